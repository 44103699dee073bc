-- The newest view of each source, area and period.
SELECT v.id AS view_id, source_id, name AS source_name, geography_version, start_date, end_date,
       data_table, last_updated, count(DISTINCT data_table) OVER same AS n_versions
FROM catalog_views v LEFT JOIN catalog_sources s ON s.id = v.source_id
WINDOW same AS (PARTITION BY source_id, geography_version, start_date, end_date)
QUALIFY row_number() OVER (same ORDER BY last_updated DESC NULLS LAST, v.id DESC) = 1
