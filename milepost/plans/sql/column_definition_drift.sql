-- The shared columns of each pair whose type, nullability or rank differs.
SELECT p.state, p.table_name, new.column_name,
       old.column_type AS old_type, new.column_type AS new_type,
       old.column_not_null AS old_not_null, new.column_not_null AS new_not_null,
       (row_number() OVER (pair ORDER BY old.column_number, old.column_name))::INT AS old_rank,
       (row_number() OVER (pair ORDER BY new.column_number, new.column_name))::INT AS new_rank
FROM snapshots p
JOIN live_columns new ON new.table_schema = p.state AND new.table_name = p.table_name
JOIN live_columns old
  ON old.table_schema = p.state AND old.table_name = p.prev_table_name
 AND old.column_name = new.column_name
WINDOW pair AS (PARTITION BY p.state, p.table_name)
QUALIFY old_type != new_type OR old_not_null != new_not_null OR old_rank != new_rank
