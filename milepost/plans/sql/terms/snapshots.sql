-- Snapshots, their chains, their rows and their segments.

CREATE VIEW snapshot_tables AS
SELECT regexp_extract(table_name, '(?s)^(.+?)_([0-9]{4})_v', 1) AS family,
       table_schema AS state,
       regexp_extract(table_name, '(?s)^(.+?)_([0-9]{4})_v', 2)::INT AS data_year,
       substr(table_name, length(family) + 8, if(family = 'tmc_identification', 15, 14)) AS stamp,
       table_name
FROM table_listing
WHERE regexp_full_match(table_schema, '[a-z]{2}')
  AND regexp_matches(table_name, '(?s)^.+?_[0-9]{4}_v');

CREATE VIEW held_tables AS
SELECT *, min(table_name) OVER (PARTITION BY family, state, data_year, stamp) AS held_by
FROM snapshot_tables;

CREATE VIEW snapshots AS
SELECT family, state, data_year, stamp, table_name, n_copies,
       CASE WHEN regexp_full_match(stamp, if(family = 'tmc_identification', '\d{8}[tT]\d{6}', '\d{14}'))
             AND stamp NOT LIKE '0000%'
            THEN try_strptime(regexp_replace(stamp, '[tT]', ''), '%Y%m%d%H%M%S')
       END AS stamp_time,
       lag(table_name) OVER chain AS prev_table_name,
       (dense_rank() OVER (PARTITION BY family, state ORDER BY data_year) - 1)::INT AS year_version,
       (row_number() OVER chain - 1)::INT AS chain_position,
       lead(stamp) OVER chain IS NULL AS is_latest
FROM (
    SELECT family, state, data_year, stamp, min(table_name) AS table_name, count(*) - 1 AS n_copies
    FROM snapshot_tables GROUP BY family, state, data_year, stamp
)
WINDOW chain AS (PARTITION BY family, state, data_year ORDER BY stamp);

CREATE VIEW live_columns AS
SELECT * FROM table_columns WHERE NOT is_dropped AND column_number > 0;

CREATE VIEW relations AS
SELECT table_schema, table_name, list(column_name ORDER BY column_name) AS names
FROM live_columns GROUP BY table_schema, table_name;

CREATE VIEW declared_snapshots AS
SELECT s.*, coalesce(own.names, []) AS names, coalesce(previous.names, []) AS prev_names
FROM snapshots s
LEFT JOIN relations own ON own.table_schema = s.state AND own.table_name = s.table_name
LEFT JOIN relations previous
       ON previous.table_schema = s.state AND previous.table_name = s.prev_table_name;

CREATE VIEW pairs AS
SELECT * FROM declared_snapshots WHERE prev_table_name IS NOT NULL;

CREATE VIEW downloads AS
SELECT * FROM declared_snapshots WHERE family = 'tmc_identification';

CREATE VIEW download_rows AS
SELECT s.state, s.data_year, s.stamp, s.chain_position, s.is_latest, r.* EXCLUDE (table_schema),
       struct_pack(tmc, road, direction, cross_street, county, zip, postal_code, start_lat,
                   start_lon, end_lat, end_lon, miles, road_order, f_system, lanes, aadt,
                   truck_aadt) AS content
FROM tmc_identification r
JOIN snapshots s ON s.state = r.table_schema AND s.table_name = r.table_name
WHERE s.family = 'tmc_identification';

CREATE VIEW cache_rows AS
SELECT s.state, s.data_year, r.* EXCLUDE (table_schema),
       struct_pack(tmc, road, direction, county, county_code, miles, f_system, aadt, avg_speed,
                   is_urban, planning_area, planning_region, bounding_box) AS content
FROM tmc_metadata r
JOIN snapshots s ON s.state = r.table_schema AND s.table_name = r.table_name
WHERE s.family = 'tmc_metadata';

CREATE VIEW download_segments AS
SELECT * FROM download_rows WHERE tmc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, table_name, tmc
    ORDER BY road NULLS FIRST, direction NULLS FIRST, cross_street NULLS FIRST, county NULLS FIRST,
             zip NULLS FIRST, postal_code NULLS FIRST, start_lat NULLS FIRST, start_lon NULLS FIRST,
             end_lat NULLS FIRST, end_lon NULLS FIRST, miles NULLS FIRST, road_order NULLS FIRST,
             f_system NULLS FIRST, lanes NULLS FIRST, aadt NULLS FIRST, truck_aadt NULLS FIRST
) = 1;

CREATE VIEW cache_segments AS
SELECT * FROM cache_rows WHERE tmc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, table_name, tmc
    ORDER BY road NULLS FIRST, direction NULLS FIRST, county NULLS FIRST, county_code NULLS FIRST,
             miles NULLS FIRST, f_system NULLS FIRST, aadt NULLS FIRST, avg_speed NULLS FIRST,
             is_urban NULLS FIRST, planning_area NULLS FIRST, planning_region NULLS FIRST,
             bounding_box NULLS FIRST
) = 1;

CREATE VIEW latest_segments AS
SELECT * FROM download_segments WHERE is_latest;

-- The rows of both road families, with their content as JSON so that they fit into one relation.
CREATE VIEW road_rows AS
SELECT state, table_name, to_json(content)::VARCHAR AS content FROM download_rows
UNION ALL
SELECT state, table_name, to_json(content)::VARCHAR FROM cache_rows;

CREATE VIEW previous_road_rows AS
SELECT s.state, s.table_name, content
FROM snapshots s JOIN road_rows r ON r.state = s.state AND r.table_name = s.prev_table_name;

CREATE VIEW road_snapshots AS
SELECT s.*,
       coalesce(own.n, 0) AS n_rows,
       coalesce(removed.n, 0) AS n_removed,
       coalesce(added.n, 0) AS n_added,
       CASE WHEN prev_table_name IS NULL THEN 'INITIAL_VERSION'
            WHEN names != prev_names THEN 'SCHEMA_CHANGED'
            WHEN removed.n > 0 THEN 'DATA_CHANGED'
            ELSE 'UNCHANGED' END AS label
FROM declared_snapshots s
LEFT JOIN (SELECT state, table_name, count(*) AS n FROM road_rows GROUP BY ALL) own
    USING (state, table_name)
LEFT JOIN (
    SELECT state, table_name, count(*) AS n
    FROM (FROM previous_road_rows EXCEPT ALL FROM road_rows) GROUP BY ALL
) removed USING (state, table_name)
LEFT JOIN (
    SELECT state, table_name, count(*) AS n
    FROM (FROM road_rows EXCEPT ALL FROM previous_road_rows) GROUP BY ALL
) added USING (state, table_name)
WHERE family IN ('tmc_identification', 'tmc_metadata');

CREATE VIEW content_columns AS
SELECT * FROM (
    SELECT 'tmc_identification' AS family, column_name, column_type AS stacked_type
    FROM (DESCRIBE tmc_identification)
    UNION ALL
    SELECT 'tmc_metadata', column_name, column_type FROM (DESCRIBE tmc_metadata)
)
WHERE column_name NOT IN ('table_schema', 'table_name', 'download_timestamp');

-- One row per pair of downloads, segment and shared column whose value differs.
CREATE VIEW changed_cells AS
SELECT p.state, p.data_year, p.table_name, p.chain_position, new.tmc, column_name,
       to_json(old.content) ->> column_name AS old_value,
       to_json(new.content) ->> column_name AS new_value
FROM downloads p
JOIN download_segments new USING (state, table_name)
JOIN download_segments old
  ON old.state = p.state AND old.table_name = p.prev_table_name AND old.tmc = new.tmc
 AND old.content IS DISTINCT FROM new.content
JOIN content_columns USING (family)
WHERE column_name IN names AND column_name IN prev_names AND old_value IS DISTINCT FROM new_value;
