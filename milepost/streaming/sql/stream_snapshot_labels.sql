-- The labels that the downloads have once all are listed.
SELECT state, table_name, prev_table_name, label
FROM road_snapshots WHERE family = 'tmc_identification'
