-- The live columns, and whether their table is listed.
SELECT c.* EXCLUDE (is_dropped), t.table_name IS NOT NULL AS is_listed
FROM live_columns c
LEFT JOIN table_listing t ON t.table_schema = c.table_schema AND t.table_name = c.table_name
