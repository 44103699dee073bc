-- The JSON Schema fragment of every live column.
SELECT table_schema, table_name, column_name, column_type, json_normalize(json_type) AS json_type
FROM live_columns JOIN json_types USING (column_type)
