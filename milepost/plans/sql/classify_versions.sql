-- The label of each road snapshot, where only lost rows are a change of data.
SELECT family, state, table_name, n_rows,
       if(label IN ('DATA_CHANGED', 'UNCHANGED'), n_removed, NULL) AS n_removed,
       if(label IN ('DATA_CHANGED', 'UNCHANGED'), n_added, NULL) AS n_added,
       label
FROM road_snapshots
