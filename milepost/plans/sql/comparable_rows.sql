-- The distinct contents of each download, with their counts.
SELECT state, table_name, unnest(content), n_rows
FROM (SELECT state, table_name, content, count(*) AS n_rows FROM download_rows GROUP BY ALL)
