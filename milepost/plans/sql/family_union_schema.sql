-- Every column of every family, with how widely and as what it is declared.
SELECT family, column_name, count(*) AS n_snapshots,
       list(DISTINCT column_type ORDER BY column_type) AS column_types,
       last(column_type ORDER BY data_year, stamp, state) AS newest_type,
       count(*) = family_size AS is_everywhere,
       count(*) FILTER (column_not_null) = family_size AS is_required
FROM (SELECT *, count(*) OVER (PARTITION BY family) AS family_size FROM snapshots) s
JOIN live_columns c ON c.table_schema = s.state AND c.table_name = s.table_name
GROUP BY family, family_size, column_name
