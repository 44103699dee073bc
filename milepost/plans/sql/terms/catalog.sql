-- What views point at and record, and the views that the snapshot loads make.

CREATE VIEW targeted_views AS
SELECT *,
       if(data_table LIKE '%.%', split(replace(data_table, '"', ''), '.')[1], NULL) AS table_schema,
       split(replace(data_table, '"', ''), '.')[2] AS table_name,
       CASE WHEN json_type(try_cast(statistics AS JSON), '$.previous_version_comparison') = 'VARCHAR'
            THEN try_cast(statistics AS JSON) ->> '$.previous_version_comparison'
       END AS label
FROM catalog_views;

CREATE VIEW representatives AS
SELECT source_id, table_schema, table_name FROM targeted_views
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY data_table DESC NULLS LAST) = 1;

CREATE VIEW state_codes AS
SELECT state, min(state_code) AS geography_version, count(DISTINCT state_code) AS n_state_codes
FROM fips_codes WHERE state_code IS NOT NULL GROUP BY state;

CREATE VIEW snapshot_views AS
SELECT family, s.state, table_name, label,
       source.id AS source_id,
       'TABULAR' AS data_type,
       'YEAR' AS interval_version,
       geography_version,
       year_version::VARCHAR AS version,
       if(family = 'tmc_identification', 'https://downloads.example/roads/', NULL) AS source_url,
       if(family = 'tmc_identification', 'UPSTREAM', 'IN_HOUSE') AS publisher,
       '"' || s.state || '".' || table_name AS data_table,
       source_url AS download_url,
       NULL::VARCHAR AS tiles_url,
       make_date(data_year, 1, 1) AS start_date,
       make_date(data_year, 12, 31) AS end_date,
       stamp_time AS last_updated,
       '{"previous_version_comparison":"' || label || '"}' AS statistics,
       source.id IS NOT NULL AND geography_version IS NOT NULL AND stamp_time IS NOT NULL
           AS is_complete
FROM road_snapshots s
LEFT JOIN state_codes USING (state)
LEFT JOIN catalog_sources source ON source.name = 'ROADS:' || upper(family);

CREATE VIEW last_view_id AS
SELECT greatest(max(id), 0) FROM catalog_views;

CREATE VIEW last_source_id AS
SELECT greatest(max(id), 0) FROM catalog_sources;

CREATE VIEW loaded_views AS
SELECT * FROM snapshot_views QUALIFY bool_and(is_complete) OVER (PARTITION BY family);

CREATE VIEW first_requests AS
SELECT * FROM source_descriptors
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM catalog_sources)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY descriptor_id) = 1;
