-- The runs of snapshots in which each segment keeps its content.
WITH marked AS (
    SELECT *, lag(chain_position) OVER life IS DISTINCT FROM chain_position - 1
              OR lag(content) OVER life IS DISTINCT FROM content AS starts_run
    FROM download_segments
    WINDOW life AS (PARTITION BY state, data_year, tmc ORDER BY chain_position)
), numbered AS (
    SELECT *, count(*) FILTER (starts_run)
                  OVER (PARTITION BY state, data_year, tmc ORDER BY chain_position) AS run
    FROM marked
), runs AS (
    SELECT state, data_year, tmc, run, road, miles, lanes, aadt, min(stamp) AS from_stamp,
           max(chain_position) + 1 AS chain_position, count(*) AS n_snapshots
    FROM numbered GROUP BY state, data_year, tmc, run, road, miles, lanes, aadt
)
SELECT state, data_year, tmc, from_stamp, stamp AS to_stamp, n_snapshots, road, miles, lanes, aadt
FROM runs LEFT JOIN downloads USING (state, data_year, chain_position)
