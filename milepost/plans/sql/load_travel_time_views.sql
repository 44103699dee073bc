-- One view per state and month of readings.
SELECT (FROM last_view_id) + row_number() OVER (ORDER BY source_id, data_table) AS id, *
FROM (
    SELECT source.id AS source_id, 'TABULAR' AS data_type,
           strftime(measured_at, '%Y-%m') AS interval_version, geography_version,
           '"' || state || '".travel_times_' || strftime(measured_at, '%Y_%m') AS data_table,
           date_trunc('month', measured_at)::DATE AS start_date, last_day(measured_at) AS end_date,
           max(received_at) AS last_updated, count(*) AS n_rows, count(DISTINCT tmc) AS n_codes,
           count(DISTINCT (tmc, measured_at)) FILTER (tmc IS NOT NULL) AS n_readings,
           count(DISTINCT measured_at::DATE) AS n_days
    FROM travel_times
    JOIN state_codes USING (state)
    JOIN catalog_sources source ON source.name = 'ROADS:TRAVEL_TIMES'
    WHERE measured_at IS NOT NULL
    GROUP BY ALL
)
