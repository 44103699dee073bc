-- Each chain with its version number and extent.
SELECT family, state, data_year, year_version, count(*) AS n_snapshots,
       min(stamp) AS first_stamp, max(stamp) AS latest_stamp
FROM snapshots GROUP BY ALL
