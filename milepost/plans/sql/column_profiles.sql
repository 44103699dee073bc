-- Nulls, distinct values and extremes of each declared content column of each download.
WITH cells AS (
    SELECT state, table_name, column_name, doc, doc ->> column_name AS cell,
           if(stacked_type = 'VARCHAR', cell, NULL) AS text,
           if(stacked_type = 'VARCHAR', NULL, try_cast(cell AS DOUBLE)) AS number
    FROM downloads
    JOIN content_columns USING (family)
    LEFT JOIN (SELECT state, table_name, to_json(content) AS doc FROM download_rows)
        USING (state, table_name)
    WHERE column_name IN names
)
SELECT state, table_name, column_name, count(doc) AS n_rows, count(doc) - count(cell) AS n_null,
       count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number,
       min(text) AS min_text, max(text) AS max_text
FROM cells GROUP BY ALL
