-- Removed and added rows across schema changes, on the content columns that both sides declare.
WITH changed AS (
    SELECT state, table_name, prev_table_name,
           list_sort(list_intersect(list_intersect(names, prev_names), stacked)) AS shared_columns
    FROM pairs
    JOIN (SELECT family, list(column_name) AS stacked FROM content_columns GROUP BY ALL) USING (family)
    WHERE names != prev_names
), balances AS (
    SELECT p.state, p.table_name, [content ->> name FOR name IN shared_columns] AS reduced,
           sum(if(r.table_name = p.table_name, 1, -1)) AS balance
    FROM changed p
    JOIN road_rows r ON r.state = p.state AND r.table_name IN (p.table_name, p.prev_table_name)
    GROUP BY ALL
)
SELECT state, table_name, shared_columns,
       sum(greatest(-balance, 0))::BIGINT AS n_removed, sum(greatest(balance, 0))::BIGINT AS n_added
FROM changed LEFT JOIN balances USING (state, table_name)
GROUP BY ALL
