-- The column names that each pair adds and drops.
SELECT state, table_name, prev_table_name,
       [name FOR name IN names IF name NOT IN prev_names] AS added,
       [name FOR name IN prev_names IF name NOT IN names] AS dropped,
       len(added) + len(dropped) > 0 AS schema_changed
FROM pairs
