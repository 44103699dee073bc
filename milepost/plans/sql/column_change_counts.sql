-- Changes per chain and column, and those that undo the change just before.
SELECT c.state, c.data_year, c.column_name, count(*) AS n_changes,
       count(DISTINCT c.tmc) AS n_segments,
       count(*) FILTER (c.new_value IS NULL) AS n_to_null,
       count(*) FILTER (c.old_value IS NULL) AS n_from_null,
       count(undone.tmc) AS n_reverts
FROM changed_cells c
LEFT JOIN changed_cells undone
       ON undone.state = c.state AND undone.data_year = c.data_year AND undone.tmc = c.tmc
      AND undone.column_name = c.column_name AND undone.chain_position = c.chain_position - 1
      AND undone.old_value IS NOT DISTINCT FROM c.new_value
GROUP BY ALL
