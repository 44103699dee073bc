-- The last received values of each reading, averaged over intervals of three lengths.
WITH readings AS (
    SELECT * FROM travel_times
    WHERE state IS NOT NULL AND tmc IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, tmc, measured_at
        ORDER BY received_at DESC NULLS LAST, speed DESC NULLS LAST,
                 travel_time_seconds DESC NULLS LAST
    ) = 1
)
SELECT interval_minutes, state, tmc,
       time_bucket(to_minutes(interval_minutes), measured_at) AS interval_start,
       count(*) AS n_readings,
       avg(travel_time_seconds) FILTER (isfinite(travel_time_seconds) AND travel_time_seconds > 0)
           AS avg_travel_time_seconds,
       avg(speed) FILTER (isfinite(speed) AND speed > 0) AS avg_speed
FROM (SELECT *, unnest([5, 15, 60]) AS interval_minutes FROM readings)
GROUP BY ALL
