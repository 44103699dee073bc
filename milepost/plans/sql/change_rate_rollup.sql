-- Recorded labels by source, area and year, with subtotals.
WITH counted AS (
    SELECT source_id, geography_version, year(start_date)::INT AS data_year, label
    FROM targeted_views
    QUALIFY data_table IS NULL OR id = min(id) OVER (PARTITION BY source_id, data_table)
)
SELECT (3 - grouping(source_id) - grouping(geography_version) - grouping(data_year))::INT AS depth,
       source_id, geography_version, data_year,
       count(*) FILTER (label = 'INITIAL_VERSION') AS n_initial,
       count(*) FILTER (label = 'SCHEMA_CHANGED') AS n_schema_changed,
       count(*) FILTER (label = 'DATA_CHANGED') AS n_data_changed,
       count(*) FILTER (label = 'UNCHANGED') AS n_unchanged,
       count(*) - n_initial - n_schema_changed - n_data_changed - n_unchanged AS n_unlabelled,
       (n_schema_changed + n_data_changed)
           / nullif(n_schema_changed + n_data_changed + n_unchanged, 0) AS change_rate
FROM counted GROUP BY ROLLUP (source_id, geography_version, data_year)
