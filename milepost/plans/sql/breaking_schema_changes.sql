-- The predecessor's columns that are gone, may hold other values, or may now be null.
WITH sized AS (
    SELECT *, if(column_type IN ('text', 'character varying'), 'infinity'::DOUBLE,
                 try_cast(regexp_extract(column_type, '^character( varying)?\((\d+)\)$', 2) AS DOUBLE))
                  AS longest
    FROM live_columns
)
SELECT p.state, p.table_name, old.column_name,
       old.column_type AS old_type, new.column_type AS new_type,
       CASE WHEN new_type IS NULL THEN 'DROPPED'
            WHEN (new_type = old_type
                  OR new.longest <= old.longest AND NOT old_type ^@ 'character('
                  OR new_type = 'smallint' AND old_type IN ('integer', 'real')
                  OR new_type IN ('smallint', 'integer') AND old_type = 'bigint'
                  OR new_type IN ('smallint', 'integer', 'bigint') AND old_type = 'numeric'
                  OR new_type IN ('smallint', 'integer', 'real') AND old_type = 'double precision'
                 ) IS NOT TRUE THEN 'TYPE_CHANGED'
            WHEN old.column_not_null AND NOT new.column_not_null THEN 'NOW_NULLABLE'
       END AS reason
FROM snapshots p
JOIN sized old ON old.table_schema = p.state AND old.table_name = p.prev_table_name
LEFT JOIN sized new
       ON new.table_schema = p.state AND new.table_name = p.table_name
      AND new.column_name = old.column_name
WHERE reason IS NOT NULL
