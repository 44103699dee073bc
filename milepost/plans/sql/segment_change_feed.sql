-- The inserted, deleted and updated segments of each pair of downloads.
WITH old AS (
    SELECT p.state, p.table_name, tmc
    FROM downloads p JOIN download_segments s ON s.state = p.state AND s.table_name = p.prev_table_name
), new AS (SELECT state, table_name, tmc FROM download_segments WHERE chain_position > 0)
SELECT *, 'INSERT' AS change_type, []::VARCHAR[] AS changed_columns FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT *, 'DELETE', [] FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT state, table_name, tmc, 'UPDATE', list(column_name ORDER BY column_name)
FROM changed_cells GROUP BY state, table_name, tmc
