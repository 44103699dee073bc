-- The sources once all descriptors have arrived. Which descriptor wins depends on the batches.
-- Open columns: id, descriptor_id, update_interval, category, description
SELECT name, is_new, count(DISTINCT descriptor_id) AS n_requests
FROM (SELECT name, false AS is_new FROM catalog_sources UNION ALL SELECT name, true FROM first_requests)
LEFT JOIN source_descriptors USING (name)
GROUP BY ALL
