-- Snapshots grouped by their column names and the full sorted list of their rows.
WITH whole AS (
    SELECT state, table_name, list(content ORDER BY content) AS contents FROM road_rows GROUP BY ALL
)
SELECT state, table_name, coalesce(len(contents), 0) AS n_rows,
       first_value(table_name) OVER (identical ORDER BY data_year, stamp) AS same_as,
       count(*) OVER identical AS n_identical,
       same_as != table_name AND NOT is_latest AS is_droppable
FROM declared_snapshots LEFT JOIN whole USING (state, table_name)
WHERE family IN ('tmc_identification', 'tmc_metadata')
WINDOW identical AS (PARTITION BY family, state, names, contents)
