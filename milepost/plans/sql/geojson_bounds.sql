-- The number and extent of each valid shape's positions.
SELECT shape_id, geojson_type, count(lon) AS n_positions,
       min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
FROM valid_shapes LEFT JOIN shape_positions USING (shape_id)
GROUP BY ALL
