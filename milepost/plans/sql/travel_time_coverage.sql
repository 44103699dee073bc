-- Latest segments against the codes in the readings, per state and year.
WITH codes AS (
    SELECT state, year(measured_at)::INT AS data_year, tmc, count(*) AS n FROM travel_times
    WHERE state IS NOT NULL AND tmc IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT state, data_year, table_name, miles, n
    FROM latest_segments FULL JOIN codes USING (state, data_year, tmc)
)
SELECT state, data_year, count(table_name) AS n_segments,
       count(table_name) FILTER (n > 0) AS n_observed,
       coalesce(sum(miles) FILTER (n > 0 AND isfinite(miles)), 0) AS observed_miles,
       count(n) FILTER (table_name IS NULL) AS n_unknown_codes,
       coalesce(sum(n) FILTER (table_name IS NULL), 0)::BIGINT AS n_orphan_rows
FROM (SELECT state, data_year FROM downloads UNION SELECT state, data_year FROM codes)
LEFT JOIN matched USING (state, data_year)
GROUP BY ALL
