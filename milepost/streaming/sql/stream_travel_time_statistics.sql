-- The daily delivery statistics once all readings have arrived.
WITH readings AS (
    SELECT state, tmc, measured_at, count(*) AS n, min(received_at) AS first_received,
           last(speed ORDER BY received_at NULLS FIRST, speed NULLS FIRST) AS final_speed
    FROM travel_times
    WHERE state IS NOT NULL AND tmc IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY state, tmc, measured_at
)
SELECT state, measured_at::DATE AS measured_date, sum(n)::BIGINT AS n_rows, count(*) AS n_readings,
       count(DISTINCT tmc) AS n_codes,
       count(*) FILTER (first_received > measured_at + INTERVAL 24 HOUR) AS n_late,
       avg(final_speed) FILTER (isfinite(final_speed) AND final_speed > 0) AS avg_speed
FROM readings GROUP BY ALL
