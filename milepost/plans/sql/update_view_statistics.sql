-- The figures of each catalogued download.
-- Open columns: statistics
WITH sizes AS (SELECT state, table_name, count(*) AS n FROM download_rows GROUP BY ALL),
lengths AS (
    SELECT state, table_name, count(*) AS n, sum(miles) FILTER (isfinite(miles)) AS miles
    FROM download_segments GROUP BY ALL
)
SELECT id, coalesce(sizes.n, 0) AS n_rows, coalesce(lengths.n, 0) AS n_segments,
       coalesce(miles, 0) AS total_miles,
       list_sort(list_distinct([
           name FOR name IN coalesce(json_keys(try_cast(statistics AS JSON)), [])
           IF name NOT IN ('n_rows', 'n_segments', 'total_miles')
       ])) AS kept_members
FROM downloads d
LEFT JOIN sizes USING (state, table_name)
LEFT JOIN lengths USING (state, table_name)
JOIN targeted_views v ON v.table_schema = d.state AND v.table_name = d.table_name
