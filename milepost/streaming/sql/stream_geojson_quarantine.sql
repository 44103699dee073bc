-- The accepted and quarantined shapes once all have arrived.
SELECT state, data_year, geojson_type, count(*) FILTER (is_valid) AS n_accepted,
       count(*) FILTER (NOT is_valid) AS n_quarantined, count(*) FILTER (geojson IS NULL) AS n_null,
       min(shape_id) FILTER (NOT is_valid) AS first_bad_id
FROM (SELECT *, shape_id IN (SELECT shape_id FROM valid_shapes) AS is_valid FROM segment_shapes)
GROUP BY ALL
