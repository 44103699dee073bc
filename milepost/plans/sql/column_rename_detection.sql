-- How well the values of each dropped column carry over into each added one.
WITH candidates AS (
    SELECT state, table_name, prev_table_name, old.column_name AS old_column,
           new.column_name AS new_column, old.stacked_type = new.stacked_type AS is_same_type
    FROM pairs
    JOIN content_columns old USING (family)
    JOIN content_columns new USING (family)
    WHERE old.column_name IN prev_names AND old.column_name NOT IN names
      AND new.column_name IN names AND new.column_name NOT IN prev_names
), segments AS (
    SELECT state, table_name, tmc, to_json(content) AS content FROM download_segments
    UNION ALL
    SELECT state, table_name, tmc, to_json(content) FROM cache_segments
), compared AS (
    SELECT c.*, old.content ->> old_column AS old_value, new.content ->> new_column AS new_value,
           new.tmc IS NOT NULL AS is_shared
    FROM candidates c
    LEFT JOIN segments old ON old.state = c.state AND old.table_name = c.prev_table_name
    LEFT JOIN segments new ON new.state = c.state AND new.table_name = c.table_name AND new.tmc = old.tmc
)
SELECT state, table_name, old_column, new_column,
       count(old_value) FILTER (is_shared) AS n_compared,
       count(*) FILTER (is_same_type AND old_value = new_value) AS n_equal,
       n_compared > 0 AND 10 * n_equal >= 9 * n_compared AS is_rename
FROM compared GROUP BY state, table_name, old_column, new_column
