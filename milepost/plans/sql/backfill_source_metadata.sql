-- Every source with its representative table and its metadata after a backfill from schema zy.
SELECT id, name, r.table_schema, r.table_name,
       s.metadata IS NULL AND simplified_schema IS NOT NULL AS is_filled,
       coalesce(s.metadata, to_json(simplified_schema)::VARCHAR) AS metadata
FROM catalog_sources s
LEFT JOIN representatives r ON r.source_id = s.id
LEFT JOIN (FROM simplified_schemas WHERE table_schema = 'zy') USING (table_schema, table_name)
