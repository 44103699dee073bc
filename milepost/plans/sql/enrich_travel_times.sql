-- Each reading with its segment in the newest download of its state and year made by then.
WITH dated AS (
    SELECT t.*, (
        SELECT arg_max(table_name, (stamp_time, stamp)) FROM snapshots s
        WHERE family = 'tmc_identification' AND s.state = t.state
          AND data_year = year(measured_at) AND stamp_time <= measured_at
    ) AS table_name
    FROM travel_times t
)
SELECT d.*,
       CASE WHEN d.table_name IS NULL THEN 'NO_SNAPSHOT'
            WHEN s.tmc IS NULL THEN 'UNKNOWN_CODE' ELSE 'MATCHED' END AS status,
       road, direction, county, miles, f_system, aadt
FROM dated d
LEFT JOIN download_segments s ON s.state = d.state AND s.table_name = d.table_name AND s.tmc = d.tmc
