-- Each pair with the days between its stamps, and whether it was listed out of order.
SELECT s.state, s.table_name, prev_table_name,
       (stamp_time::DATE - lag(stamp_time::DATE) OVER chain)::INT AS days_apart,
       lag(listed_at) OVER chain > listed_at AS arrived_late
FROM snapshots s JOIN table_listing t ON t.table_schema = s.state AND t.table_name = s.table_name
WINDOW chain AS (PARTITION BY family, s.state, data_year ORDER BY stamp)
QUALIFY prev_table_name IS NOT NULL
