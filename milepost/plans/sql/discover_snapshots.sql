-- The role of every listed table.
SELECT table_schema, table_name,
       CASE WHEN held_by = table_name THEN 'SNAPSHOT'
            WHEN held_by IS NOT NULL THEN 'COPY'
            WHEN regexp_matches(table_name, '(?s)^.+_[0-9]{4}_v') THEN 'NOT_A_STATE'
            ELSE 'UNVERSIONED' END AS role,
       family, data_year, stamp, held_by
FROM table_listing
LEFT JOIN (SELECT state AS table_schema, * FROM held_tables) USING (table_schema, table_name)
