-- One row per feature of the valid shapes.
-- Open columns: geometry
SELECT shape_id, feature_index::INT AS feature_index, state, data_year, tmc,
       CASE WHEN json_type(feature, '$.properties.road') = 'VARCHAR'
            THEN feature ->> '$.properties.road' END AS road,
       CASE WHEN json_type(feature, '$.properties.miles') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (feature ->> '$.properties.miles')::DOUBLE END AS miles,
       feature ->> '$.geometry.type' AS geometry_type,
       coalesce(n, 0) AS n_positions
FROM valid_shapes
JOIN shape_features USING (shape_id)
LEFT JOIN (SELECT shape_id, feature_index, count(*) AS n FROM shape_positions GROUP BY ALL)
    USING (shape_id, feature_index)
