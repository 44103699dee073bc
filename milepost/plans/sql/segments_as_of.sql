-- The rows of the download that was the newest of each chain on 2021-07-01.
SELECT state, data_year, table_name, unnest(content)
FROM download_rows
SEMI JOIN (
    FROM downloads WHERE stamp_time <= TIMESTAMP '2021-07-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY state, data_year ORDER BY stamp_time DESC, stamp DESC) = 1
) USING (state, table_name)
