-- Each road snapshot's size against the median of its chain.
SELECT state, table_name, n_rows, lag(n_rows) OVER (chain ORDER BY stamp) AS n_previous,
       median(n_rows) OVER chain AS chain_median,
       CASE WHEN n_rows = 0 THEN 'EMPTY' WHEN n_rows < chain_median / 2 THEN 'SHRUNK'
            WHEN n_rows > chain_median * 1.5 THEN 'SWOLLEN' ELSE 'NORMAL' END AS status
FROM road_snapshots
WINDOW chain AS (PARTITION BY family, state, data_year)
