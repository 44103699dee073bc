-- Each spatial type spelling with the GeoJSON form that it matches.
SELECT column_type, count(*) AS n_columns, geojson_type
FROM live_columns
JOIN spelled_types USING (column_type)
LEFT JOIN geojson_schemas ON kind = geojson_type
WHERE regexp_matches(column_type, 'geometry|geography')
GROUP BY ALL
