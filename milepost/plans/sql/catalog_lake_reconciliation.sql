-- Listed tables and view targets, matched both ways.
SELECT table_schema, table_name, count(v.id) AS n_views, count(DISTINCT source_id) AS n_sources,
       min(v.id) AS first_view_id,
       CASE WHEN count(is_listed) = 0 THEN 'DANGLING'
            WHEN count(v.id) = 0 THEN 'UNCATALOGUED' ELSE 'CATALOGUED' END AS status
FROM (SELECT *, true AS is_listed FROM table_listing)
FULL JOIN (FROM targeted_views WHERE table_name IS NOT NULL) v USING (table_schema, table_name)
GROUP BY table_schema, table_name
