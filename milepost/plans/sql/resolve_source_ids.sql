-- Each descriptor with the id of the source that has its name.
SELECT DISTINCT descriptor_id, name, id AS source_id
FROM source_descriptors LEFT JOIN catalog_sources USING (name)
