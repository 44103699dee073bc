-- The codes that the latest downloads of a year hold under several states.
SELECT data_year, tmc, list(state ORDER BY state) AS states,
       count(DISTINCT (road, direction, miles, aadt)) = 1 AS is_consistent,
       min(miles) FILTER (isfinite(miles)) AS min_miles,
       max(miles) FILTER (isfinite(miles)) AS max_miles
FROM latest_segments GROUP BY data_year, tmc HAVING count(*) > 1
