-- What each source's views amount to.
-- Open columns: statistics
SELECT s.id, count(v.id) AS n_views, count(DISTINCT geography_version) AS n_areas,
       min(v.start_date) FILTER (v.start_date <= v.end_date) AS start_date,
       max(v.end_date) FILTER (v.start_date <= v.end_date) AS end_date,
       max(v.last_updated) AS last_updated
FROM catalog_sources s LEFT JOIN catalog_views v ON v.source_id = s.id
GROUP BY s.id
