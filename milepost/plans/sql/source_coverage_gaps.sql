-- A gap starts after a period if the next day is uncovered, and lasts until the next period starts.
WITH periods AS (
    SELECT DISTINCT source_id, geography_version, start_date, end_date
    FROM catalog_views WHERE start_date <= end_date
)
SELECT p.source_id, p.geography_version, p.end_date + 1 AS gap_start,
       min(later.start_date) - 1 AS gap_end, gap_end - gap_start + 1 AS n_days
FROM periods p
JOIN periods later
  ON later.source_id = p.source_id AND later.end_date > p.end_date
 AND later.geography_version IS NOT DISTINCT FROM p.geography_version
GROUP BY p.source_id, p.geography_version, p.end_date
HAVING n_days > 0
