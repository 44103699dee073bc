-- Each layer's last valid shape per code against the latest download.
WITH drawn AS (
    SELECT state, data_year, tmc, shape_id,
           if(geojson_type = 'Feature', doc -> '$.properties', NULL) AS properties
    FROM valid_shapes WHERE tmc IS NOT NULL
    QUALIFY shape_id = max(shape_id) OVER (PARTITION BY state, data_year, tmc)
), matched AS (FROM drawn FULL JOIN latest_segments USING (state, data_year, tmc))
SELECT state, data_year, tmc, shape_id, road, miles,
       CASE WHEN shape_id IS NULL THEN 'NO_SHAPE'
            WHEN table_name IS NULL THEN 'NO_SEGMENT'
            WHEN json_type(properties, '$.road') = 'VARCHAR'
             AND (properties ->> '$.road') IS DISTINCT FROM road THEN 'DIFFERS'
            WHEN json_type(properties, '$.miles') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND try_cast(properties ->> '$.miles' AS DOUBLE) IS DISTINCT FROM miles THEN 'DIFFERS'
            ELSE 'AGREES' END AS status
FROM matched
SEMI JOIN (SELECT state, data_year FROM drawn INTERSECT SELECT state, data_year FROM downloads)
    USING (state, data_year)
