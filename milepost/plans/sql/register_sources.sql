-- All sources after registration.
SELECT *, false AS is_new FROM catalog_sources
UNION ALL
SELECT (FROM last_source_id) + row_number() OVER (ORDER BY descriptor_id),
       name, update_interval, category, description, NULL, NULL, true
FROM first_requests
