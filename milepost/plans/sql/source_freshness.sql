-- Each source's age on 2026-01-01 against its update interval.
SELECT *, CASE WHEN last_updated IS NULL THEN 'NEVER_LOADED'
               WHEN allowed_days IS NULL THEN 'UNSCHEDULED'
               WHEN age_days > allowed_days THEN 'OVERDUE' ELSE 'FRESH' END AS status
FROM (
    SELECT s.id AS source_id, name, count(v.id) AS n_views,
           max(known_update) AS last_updated,
           (DATE '2026-01-01' - max(known_update)::DATE)::INT AS age_days,
           CASE upper(regexp_replace(update_interval, '[ *]', '', 'g'))
                WHEN 'DAILY' THEN 1 WHEN 'WEEKLY' THEN 7 WHEN 'MONTHLY' THEN 31
                WHEN 'QUARTERLY' THEN 92 WHEN 'YEARLY' THEN 366 END AS allowed_days
    FROM catalog_sources s
    LEFT JOIN (
        SELECT *, if(last_updated < '2026-01-01', last_updated, NULL) AS known_update
        FROM catalog_views
    ) v ON v.source_id = s.id
    GROUP BY s.id, name, update_interval
)
