-- Each relation's description once all its columns have arrived.
SELECT table_schema, table_name,
       list(column_name ORDER BY column_number, column_name) AS column_names,
       list(column_type ORDER BY column_number, column_name) AS column_types,
       list(column_name ORDER BY column_name) FILTER (column_not_null) AS required_columns
FROM live_columns GROUP BY table_schema, table_name
