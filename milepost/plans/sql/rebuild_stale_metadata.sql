-- What a rebuild at the start of 2026 gives, for a cache that holds no earlier rebuilt snapshot.
WITH cached AS (
    SELECT state, data_year, min(stamp) AS first_stamp, bool_or(stamp = '20260101000000') AS is_taken,
           max(stamp_time) AS cached_at
    FROM snapshots WHERE family = 'tmc_metadata' GROUP BY ALL
), changes AS (
    SELECT state, data_year, max(stamp_time) AS changed_at FROM road_snapshots
    WHERE family = 'tmc_identification' AND (chain_position = 0 OR n_removed + n_added > 0)
    GROUP BY ALL
), sizes AS (
    SELECT state, data_year, count(*) AS n, count(avg_speed) AS speeds, count(bounding_box) AS boxes
    FROM built_segments GROUP BY ALL
), chains AS (
    SELECT *, status != 'CURRENT' AND is_taken IS NOT TRUE AS is_rebuilt
    FROM cache_statuses
    LEFT JOIN cached USING (state, data_year)
    LEFT JOIN changes USING (state, data_year)
    LEFT JOIN sizes USING (state, data_year)
    LEFT JOIN state_codes USING (state)
), loaded AS (
    SELECT *, is_rebuilt AND bool_and(geography_version IS NOT NULL OR NOT is_rebuilt) OVER ()
              AND EXISTS (FROM catalog_sources WHERE name = 'ROADS:TMC_METADATA') AS has_view
    FROM chains
)
SELECT state, data_year, status AS old_status,
       if(is_rebuilt, printf('tmc_metadata_%04d_v20260101000000', data_year), NULL) AS new_table,
       if(is_rebuilt, coalesce(n, 0), NULL) AS n_rows,
       if(is_rebuilt, coalesce(speeds, 0), NULL) AS n_speeds,
       if(is_rebuilt, coalesce(boxes, 0), NULL) AS n_boxes,
       if(has_view, if(first_stamp < '20260101000000', 'SCHEMA_CHANGED', 'INITIAL_VERSION'), NULL)
           AS label,
       label IS NOT DISTINCT FROM 'SCHEMA_CHANGED' AS is_alerted,
       CASE WHEN NOT is_rebuilt THEN status
            WHEN changed_at > greatest(cached_at, TIMESTAMP '2026-01-01') THEN 'STALE'
            ELSE 'CURRENT' END AS new_status
FROM loaded
