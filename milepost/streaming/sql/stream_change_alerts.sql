-- The daily digest once all views have arrived.
SELECT source_id, last_updated::DATE AS alert_date, name AS source_name,
       count(*) FILTER (label = 'SCHEMA_CHANGED') AS n_schema_changed,
       count(*) FILTER (label = 'DATA_CHANGED') AS n_data_changed,
       list(DISTINCT data_table ORDER BY data_table) AS data_tables
FROM (SELECT DISTINCT source_id, data_table, last_updated, label FROM targeted_views)
LEFT JOIN catalog_sources ON id = source_id
WHERE label IN ('SCHEMA_CHANGED', 'DATA_CHANGED')
  AND data_table IS NOT NULL AND last_updated IS NOT NULL
GROUP BY ALL
