-- The label of each road snapshot, where added rows are a change of data too.
SELECT family, state, table_name, n_rows,
       if(s.label IN ('DATA_CHANGED', 'UNCHANGED'), s.n_removed, NULL) AS n_removed,
       if(s.label IN ('DATA_CHANGED', 'UNCHANGED'), s.n_added, NULL) AS n_added,
       if(s.label = 'UNCHANGED' AND s.n_added > 0, 'DATA_CHANGED', s.label) AS label
FROM road_snapshots s
