-- The contents whose count differs between neighbouring metadata snapshots.
SELECT state, table_name, unnest(content), n_previous, n_current
FROM (
    SELECT p.state, p.table_name, content,
           count(*) FILTER (r.table_name = p.prev_table_name) AS n_previous,
           count(*) FILTER (r.table_name = p.table_name) AS n_current
    FROM pairs p
    JOIN cache_rows r ON r.state = p.state AND r.table_name IN (p.table_name, p.prev_table_name)
    WHERE family = 'tmc_metadata' AND names = prev_names
    GROUP BY ALL
)
WHERE n_previous != n_current
