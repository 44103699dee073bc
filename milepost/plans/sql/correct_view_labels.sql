-- The recorded and the true label of every view of a road snapshot.
SELECT id, data_table, v.label AS recorded_label, s.label,
       v.label IS DISTINCT FROM s.label AS is_corrected
FROM targeted_views v JOIN road_snapshots s ON s.state = v.table_schema AND s.table_name = v.table_name
