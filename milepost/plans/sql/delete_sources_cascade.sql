-- The sources and views that remain after the requested deletions.
WITH deleted AS (SELECT id FROM catalog_sources SEMI JOIN source_removals ON id = source_id)
SELECT 'source' AS record_kind, id, id AS source_id, name AS title
FROM catalog_sources WHERE id NOT IN (FROM deleted)
UNION ALL
SELECT 'view', id, source_id, data_table FROM catalog_views WHERE source_id NOT IN (FROM deleted)
