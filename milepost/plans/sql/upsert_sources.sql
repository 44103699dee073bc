-- All sources after each name's last descriptor.
WITH last_requests AS (
    SELECT * FROM source_descriptors WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY descriptor_id DESC) = 1
)
SELECT coalesce(s.id, (FROM last_source_id)
                      + row_number() OVER (PARTITION BY s.id ORDER BY descriptor_id)) AS id,
       name, d.update_interval, d.category, d.description, s.statistics, s.metadata,
       CASE WHEN s.id IS NULL THEN 'INSERTED'
            WHEN (s.update_interval, s.category, s.description)
                 IS DISTINCT FROM (d.update_interval, d.category, d.description) THEN 'UPDATED'
            ELSE 'KEPT' END AS action
FROM last_requests d LEFT JOIN catalog_sources s USING (name)
UNION ALL
SELECT *, 'KEPT' FROM catalog_sources ANTI JOIN last_requests USING (name)
