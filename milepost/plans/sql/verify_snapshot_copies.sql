-- The rows that each copy of a road snapshot lacks and adds.
WITH copies AS (
    SELECT state, table_name, held_by FROM held_tables
    WHERE table_name != held_by AND family IN ('tmc_identification', 'tmc_metadata')
), stacked(state, table_name, content) AS (
    SELECT table_schema, table_name,
           json_array(*COLUMNS(* EXCLUDE (table_schema, table_name, download_timestamp)))
    FROM tmc_identification
    UNION ALL
    SELECT table_schema, table_name, json_array(*COLUMNS(* EXCLUDE (table_schema, table_name)))
    FROM tmc_metadata
), balances AS (
    SELECT c.state, c.table_name, content, sum(if(r.table_name = c.held_by, -1, 1)) AS balance
    FROM copies c JOIN stacked r ON r.state = c.state AND r.table_name IN (c.table_name, c.held_by)
    GROUP BY ALL
)
SELECT state, table_name, held_by,
       sum(greatest(-balance, 0))::BIGINT AS n_missing, sum(greatest(balance, 0))::BIGINT AS n_extra
FROM copies LEFT JOIN balances USING (state, table_name)
GROUP BY ALL
