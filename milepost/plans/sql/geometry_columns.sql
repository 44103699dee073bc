-- The spatial columns with their subtype, coordinate system and GeoJSON schema.
SELECT table_schema, table_name, column_name, column_type, subtype,
       if(subtype IS NULL, NULL, try_cast(regexp_extract(column_type, ',\s*([+-]?\d+)\s*\)$', 1) AS INT))
           AS srid,
       geojson_type, json_schema
FROM live_columns
JOIN spelled_types USING (column_type)
LEFT JOIN geojson_schemas ON kind = geojson_type
WHERE regexp_matches(column_type, 'geometry|geography')
