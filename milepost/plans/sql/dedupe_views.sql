-- The first view of each source and table, with the duplicates that it replaces.
WITH described AS (
    SELECT id, source_id, data_table, row(*COLUMNS(* EXCLUDE (id))) AS details FROM catalog_views
)
SELECT v.id, v.source_id, v.data_table, count(other.id) AS n_dropped,
       count(other.id) FILTER (other.details IS DISTINCT FROM v.details) > 0 AS is_conflicting
FROM described v
LEFT JOIN described other
       ON other.source_id = v.source_id AND other.data_table = v.data_table AND other.id != v.id
GROUP BY v.id, v.source_id, v.data_table
HAVING coalesce(min(other.id) > v.id, true)
