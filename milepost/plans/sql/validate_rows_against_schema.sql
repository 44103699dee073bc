-- The rows of each download that break a declaration of their chain's first download.
WITH cells AS (
    SELECT d.state, d.table_name, c.column_name, column_type, column_not_null, stacked_type,
           doc ->> c.column_name AS cell,
           try_cast(regexp_extract(column_type, '^character( varying)?\((\d+)\)$', 2) AS INT) AS n
    FROM downloads d
    JOIN downloads first ON first.state = d.state AND first.data_year = d.data_year
    JOIN live_columns c ON c.table_schema = first.state AND c.table_name = first.table_name
    JOIN content_columns stacked ON stacked.family = d.family AND stacked.column_name = c.column_name
    JOIN (SELECT state, table_name, to_json(content) AS doc FROM download_rows) r
      ON r.state = d.state AND r.table_name = d.table_name
    WHERE first.chain_position = 0 AND c.column_name IN d.names
)
SELECT state, table_name, column_name,
       CASE WHEN cell IS NULL THEN if(column_not_null, 'required', NULL)
            WHEN stacked_type = 'VARCHAR'
             AND (length(cell) > n OR length(cell) < n AND column_type ^@ 'character(') THEN 'length'
            WHEN stacked_type = 'INTEGER'
             AND column_type = 'smallint' AND try_cast(cell AS SMALLINT) IS NULL THEN 'range'
       END AS rule,
       count(*) AS n_rows
FROM cells WHERE rule IS NOT NULL GROUP BY ALL
