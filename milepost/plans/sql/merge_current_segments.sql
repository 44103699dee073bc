-- Each state's segments as last seen, and whether that was in the state's last download.
WITH ends AS (
    SELECT state, last(table_name ORDER BY data_year, stamp) AS end_table FROM downloads GROUP BY state
)
SELECT state, tmc, first_value(table_name) OVER (segment ORDER BY data_year, stamp) AS first_table,
       table_name AS last_table, count(*) OVER segment AS n_snapshots, road, county, miles, aadt,
       table_name = end_table AS is_active
FROM download_segments JOIN ends USING (state)
WINDOW segment AS (PARTITION BY state, tmc)
QUALIFY row_number() OVER (segment ORDER BY data_year DESC, stamp DESC) = 1
