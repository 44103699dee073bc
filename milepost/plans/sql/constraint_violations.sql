-- The offending keys of the lake's default rules.
WITH names AS (SELECT name FROM catalog_sources UNION ALL SELECT name FROM source_descriptors),
offending(rule, key_text) AS (
    (SELECT 'source_pk', id::VARCHAR FROM catalog_sources QUALIFY count(*) OVER (PARTITION BY id) > 1)
    UNION ALL
    (SELECT 'view_pk', id::VARCHAR FROM catalog_views QUALIFY count(*) OVER (PARTITION BY id) > 1)
    UNION ALL
    (SELECT 'name_unique', name FROM names QUALIFY count(name) OVER (PARTITION BY name) > 1)
    UNION ALL
    (SELECT 'segment_unique', concat_ws('|', table_schema, table_name, tmc) FROM tmc_identification
     QUALIFY count(tmc) OVER (PARTITION BY table_schema, table_name, tmc) > 1)
    UNION ALL
    SELECT 'name_not_null', '' FROM names WHERE name IS NULL
    UNION ALL
    SELECT 'segment_not_null', table_schema || '|' || table_name FROM tmc_identification WHERE tmc IS NULL
    UNION ALL
    SELECT 'view_source_fk', source_id::VARCHAR FROM catalog_views
    WHERE source_id NOT IN (SELECT id FROM catalog_sources)
    UNION ALL
    SELECT 'removal_source_fk', source_id::VARCHAR FROM source_removals
    WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM catalog_sources)
    UNION ALL
    SELECT 'geojson_type_check', geojson_type FROM segment_shapes
    WHERE geojson_type IS NOT NULL AND geojson_type NOT IN (SELECT geojson_type FROM geojson_schemas)
)
SELECT rule, key_text, count(*) AS n_rows FROM offending GROUP BY ALL
