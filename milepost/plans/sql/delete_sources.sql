-- The requested sources that exist, each with its number of views.
SELECT s.id, name, count(v.id) AS n_views
FROM catalog_sources s LEFT JOIN catalog_views v ON v.source_id = s.id
WHERE s.id IN (SELECT source_id FROM source_removals)
GROUP BY ALL
