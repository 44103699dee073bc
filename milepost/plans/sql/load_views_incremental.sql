-- The views of the road snapshots that have none yet.
SELECT (FROM last_view_id) + row_number() OVER (ORDER BY source_id, data_table) AS id,
       source_id, data_table, geography_version, version, last_updated, label
FROM snapshot_views s
WHERE NOT EXISTS (
    FROM targeted_views v
    WHERE v.source_id = s.source_id AND v.table_schema = s.state AND v.table_name = s.table_name
)
QUALIFY bool_and(is_complete) OVER ()
