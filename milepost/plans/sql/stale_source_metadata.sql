-- Documented column names against those of the representative table.
WITH documented AS (
    SELECT id AS source_id,
           [entry ->> '$.name' FOR entry IN json_extract(try_cast(metadata AS JSON), '$[*]')
            IF json_type(entry, '$.name') = 'VARCHAR'] AS listed
    FROM catalog_sources WHERE json_type(try_cast(metadata AS JSON)) = 'ARRAY'
)
SELECT source_id, table_schema, table_name,
       [name FOR name IN names IF name NOT IN listed] AS undocumented,
       list_sort(list_distinct([name FOR name IN listed IF name NOT IN names])) AS obsolete,
       len(undocumented) + len(obsolete) > 0 AS is_stale
FROM documented
JOIN representatives USING (source_id)
JOIN relations USING (table_schema, table_name)
