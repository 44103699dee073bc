-- The Kolmogorov-Smirnov distance of three numeric columns, per pair of downloads.
WITH cells AS (
    UNPIVOT (SELECT state, data_year, table_name, miles, lanes, aadt FROM download_rows)
    ON miles, lanes, aadt INTO NAME column_name VALUE x
), compared AS (
    SELECT *, unnest(['miles', 'lanes', 'aadt']) AS column_name FROM downloads WHERE chain_position > 0
), shares AS (
    SELECT p.state, p.table_name, p.column_name,
           count(x) FILTER (c.table_name != p.table_name) OVER pair AS n_previous,
           count(x) FILTER (c.table_name = p.table_name) OVER pair AS n_current,
           count(x) FILTER (c.table_name != p.table_name) OVER (pair ORDER BY x) AS old_up_to,
           count(x) FILTER (c.table_name = p.table_name) OVER (pair ORDER BY x) AS new_up_to
    FROM compared p
    LEFT JOIN cells c
           ON c.state = p.state AND c.data_year = p.data_year AND c.column_name = p.column_name
          AND c.table_name IN (p.table_name, p.prev_table_name) AND isfinite(x)
    WINDOW pair AS (PARTITION BY p.state, p.table_name, p.column_name)
)
SELECT state, table_name, column_name, n_previous, n_current,
       max(abs(old_up_to / nullif(n_previous, 0) - new_up_to / nullif(n_current, 0))) AS distance
FROM shares GROUP BY state, table_name, column_name, n_previous, n_current
