-- Each type spelling with its number of columns, its fragment and its one-word type.
SELECT column_type, count(*) AS n_columns, json_normalize(json_type) AS json_type, simple_type
FROM live_columns JOIN json_types USING (column_type) JOIN simple_types USING (column_type)
GROUP BY ALL
