-- The views of all road snapshots, complete or not.
SELECT * EXCLUDE (family, state, table_name, label, tiles_url, is_complete) FROM snapshot_views
