-- Each year's last download against that of the nearest earlier year.
WITH years AS (
    SELECT state, data_year, lag(data_year) OVER (PARTITION BY state ORDER BY data_year) AS prev_year
    FROM downloads WHERE is_latest QUALIFY prev_year IS NOT NULL
), old AS (
    SELECT y.state, y.data_year, tmc, miles AS old_miles, true AS was_there
    FROM years y JOIN latest_segments s ON s.state = y.state AND s.data_year = y.prev_year
), new AS (SELECT state, data_year, tmc, miles, true AS is_there FROM latest_segments)
SELECT state, data_year, prev_year,
       count(is_there) FILTER (was_there IS NULL) AS n_new,
       count(was_there) FILTER (is_there IS NULL) AS n_retired,
       count(*) FILTER (is_there AND was_there) AS n_kept,
       count(*) FILTER (is_there AND was_there AND miles IS DISTINCT FROM old_miles) AS n_resized,
       coalesce(sum(miles) FILTER (was_there IS NULL AND isfinite(miles)), 0) AS miles_new,
       coalesce(sum(old_miles) FILTER (is_there IS NULL AND isfinite(old_miles)), 0) AS miles_retired
FROM years LEFT JOIN (FROM old FULL JOIN new USING (state, data_year, tmc)) USING (state, data_year)
GROUP BY ALL
