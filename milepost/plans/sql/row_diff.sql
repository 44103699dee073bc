-- The rows that each download lost against its predecessor.
WITH lost AS (
    SELECT p.state, p.table_name, content
    FROM downloads p JOIN download_rows r ON r.state = p.state AND r.table_name = p.prev_table_name
    WHERE names = prev_names
    EXCEPT ALL
    SELECT state, table_name, content FROM download_rows
)
SELECT state, table_name, unnest(content), n_removed
FROM (SELECT *, count(*) AS n_removed FROM lost GROUP BY ALL)
