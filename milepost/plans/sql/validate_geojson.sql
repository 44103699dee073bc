-- Whether each shape is valid.
-- Open columns: reason
SELECT shape_id, geojson_type,
       if(geojson IS NULL, NULL, shape_id IN (SELECT shape_id FROM valid_shapes)) AS is_valid
FROM segment_shapes
