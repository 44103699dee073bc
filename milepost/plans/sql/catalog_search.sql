-- The sources that match the default keywords, scored and ranked.
WITH texts AS (
    SELECT id, name AS text, 3 AS points FROM catalog_sources
    UNION ALL
    SELECT source_id, column_name, 2
    FROM targeted_views JOIN live_columns USING (table_schema, table_name)
    UNION ALL
    SELECT id, description, 1 FROM catalog_sources
), hits AS (
    SELECT DISTINCT id, points, lower(word) AS keyword
    FROM (SELECT id, points, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS word FROM texts)
    WHERE keyword IN ('bridge', 'inspection', 'truck')
)
SELECT id AS source_id, name, sum(points)::INT AS score,
       list(DISTINCT keyword ORDER BY keyword) AS matched,
       rank() OVER (ORDER BY sum(points) DESC) AS score_rank
FROM hits JOIN catalog_sources USING (id)
GROUP BY id, name
