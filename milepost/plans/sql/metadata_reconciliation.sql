-- Each cached snapshot against the download that was current when it was made.
WITH based AS (
    SELECT m.state, m.table_name, last(d.table_name ORDER BY d.stamp_time, d.stamp) AS base_table
    FROM snapshots m
    LEFT JOIN downloads d
           ON d.state = m.state AND d.data_year = m.data_year AND d.stamp_time <= m.stamp_time
    WHERE m.family = 'tmc_metadata' GROUP BY ALL
), ours AS (
    SELECT state, table_name, tmc, (road, direction, county, miles, f_system, aadt) AS cached
    FROM cache_segments
), theirs AS (
    SELECT b.state, b.table_name, tmc, (road, direction, county, miles, f_system, aadt) AS base
    FROM based b JOIN download_segments s ON s.state = b.state AND s.table_name = b.base_table
), counted AS (
    SELECT state, table_name,
           count(cached) FILTER (base IS NULL) AS n_only_metadata,
           count(base) FILTER (cached IS NULL) AS n_only_base,
           count(cached) FILTER (base IS NOT NULL AND base IS DISTINCT FROM cached) AS n_differing,
           count(cached) FILTER (base IS NOT DISTINCT FROM cached) AS n_equal
    FROM based
    LEFT JOIN (FROM ours FULL JOIN theirs USING (state, table_name, tmc)) USING (state, table_name)
    WHERE base_table IS NOT NULL GROUP BY ALL
)
SELECT * FROM based LEFT JOIN counted USING (state, table_name)
