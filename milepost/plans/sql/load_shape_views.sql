-- One view per map layer.
SELECT (FROM last_view_id) + row_number() OVER (ORDER BY source_id, data_table) AS id, *
FROM (
    SELECT source.id AS source_id, 'SPATIAL' AS data_type, 'YEAR' AS interval_version,
           geography_version, printf('"%s".shapes_%04d', s.state, s.data_year) AS data_table,
           make_date(s.data_year, 1, 1) AS start_date, make_date(s.data_year, 12, 31) AS end_date,
           count(*) AS n_shapes, count(v.shape_id) AS n_valid, count(DISTINCT v.tmc) AS n_codes
    FROM segment_shapes s
    JOIN state_codes USING (state)
    JOIN catalog_sources source ON source.name = 'ROADS:SHAPES'
    LEFT JOIN valid_shapes v ON v.shape_id = s.shape_id
    WHERE s.data_year BETWEEN 1 AND 9999
    GROUP BY ALL
)
