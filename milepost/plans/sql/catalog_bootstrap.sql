-- The three catalog tables with the rows that a setup stores and rejects.
SELECT 'catalog_sources' AS catalog_table,
       (SELECT list(column_name) FROM (DESCRIBE catalog_sources)) AS column_names,
       count(*) AS n_rows, 0::BIGINT AS n_rejected
FROM catalog_sources
UNION ALL
SELECT 'catalog_views', (SELECT list(column_name) FROM (DESCRIBE catalog_views)),
       count(s.id), count(*) - count(s.id)
FROM catalog_views v LEFT JOIN catalog_sources s ON s.id = v.source_id
UNION ALL
SELECT 'geojson_schemas', (SELECT list(column_name) FROM (DESCRIBE geojson_schemas)),
       count(*) FILTER (is_known), count(*) FILTER (NOT is_known)
FROM (
    SELECT regexp_full_match(
        geojson_type, '(Multi)?(Point|LineString|Polygon)|(Geometry|Feature)(Collection)?'
    ) AS is_known
    FROM geojson_schemas
)
