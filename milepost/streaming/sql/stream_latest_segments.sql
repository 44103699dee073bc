-- Each segment's winning row once all rows have arrived.
SELECT table_schema AS state, tmc, min(download_timestamp) OVER segment AS first_seen,
       download_timestamp, table_name, road, miles, lanes, aadt
FROM tmc_identification
WHERE regexp_full_match(table_schema, '[a-z]{2}')
  AND tmc IS NOT NULL AND download_timestamp IS NOT NULL
WINDOW segment AS (PARTITION BY table_schema, tmc)
QUALIFY row_number() OVER (
    segment ORDER BY download_timestamp DESC, table_name,
        road NULLS FIRST, direction NULLS FIRST, cross_street NULLS FIRST, county NULLS FIRST,
        zip NULLS FIRST, postal_code NULLS FIRST, start_lat NULLS FIRST, start_lon NULLS FIRST,
        end_lat NULLS FIRST, end_lon NULLS FIRST, miles NULLS FIRST, road_order NULLS FIRST,
        f_system NULLS FIRST, lanes NULLS FIRST, aadt NULLS FIRST, truck_aadt NULLS FIRST
) = 1
