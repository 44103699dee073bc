-- Each state that has snapshots, with its code.
SELECT state, count(*) AS n_snapshots, geography_version, n_state_codes > 1 AS has_several_codes
FROM snapshots LEFT JOIN state_codes USING (state)
GROUP BY ALL
