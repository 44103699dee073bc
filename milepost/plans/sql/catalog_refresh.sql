-- Each source after a setup, a registration, both full loads and a backfill from schema zy.
WITH final_views AS (
    SELECT source_id, data_table, table_schema, table_name, NULL AS new_label FROM targeted_views
    UNION ALL
    SELECT source_id, data_table, state, table_name, label FROM loaded_views
), per_source AS (
    SELECT source_id AS id, count(*) AS n_views, count(new_label) AS n_appended,
           count(*) FILTER (new_label IN ('SCHEMA_CHANGED', 'DATA_CHANGED')) AS n_changed,
           max(data_table) AS greatest_data_table,
           arg_max_null(table_schema, data_table) AS table_schema,
           arg_max_null(table_name, data_table) AS table_name
    FROM final_views GROUP BY source_id
)
SELECT name, false AS is_new, coalesce(n_views, 0) AS n_views,
       coalesce(n_appended, 0) AS n_appended, coalesce(n_changed, 0) AS n_changed,
       greatest_data_table, metadata IS NULL AND names IS NOT NULL AS is_filled
FROM catalog_sources
LEFT JOIN per_source USING (id)
LEFT JOIN (FROM relations WHERE table_schema = 'zy') USING (table_schema, table_name)
UNION ALL
SELECT name, true, 0, 0, 0, NULL, false FROM first_requests
