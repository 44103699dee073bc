-- The views of all road snapshots, or none if one would be incomplete.
SELECT (FROM last_view_id) + row_number() OVER (ORDER BY source_id, data_table) AS id,
       * EXCLUDE (family, state, table_name, label, is_complete)
FROM snapshot_views QUALIFY bool_and(is_complete) OVER ()
