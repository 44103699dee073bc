-- The faults of valid shapes, counted case by case.
WITH cases(shape_id, problem) AS (
    SELECT shape_id, 'OPEN_RING' FROM shape_paths
    WHERE form LIKE '%Polygon' AND points[1][1:2] != points[-1][1:2]
    UNION ALL
    SELECT shape_id, 'OFF_GLOBE' FROM shape_positions
    WHERE lon NOT BETWEEN -180 AND 180 OR lat NOT BETWEEN -90 AND 90
    UNION ALL
    SELECT shape_id, 'REPEATED_POSITION'
    FROM (
        SELECT shape_id, unnest(points) AS here, unnest(points[2:]) AS following
        FROM shape_paths WHERE form NOT LIKE '%Point'
    )
    WHERE here[1:2] = following[1:2]
    UNION ALL
    SELECT shape_id, 'OUTSIDE_BBOX'
    FROM (SELECT shape_id, try_cast(doc -> '$.bbox' AS DOUBLE[]) AS box FROM valid_shapes)
    JOIN shape_positions USING (shape_id)
    WHERE len(box) = 4 AND (lon < box[1] OR lat < box[2] OR lon > box[3] OR lat > box[4])
    UNION ALL
    SELECT shape_id, 'EMPTY' FROM valid_shapes ANTI JOIN shape_positions USING (shape_id)
)
SELECT shape_id, problem, count(*) AS n_cases FROM cases GROUP BY ALL
