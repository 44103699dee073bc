-- Each snapshot's problems.
SELECT family, state, table_name,
       unnest(list_filter([
           if(geography_version IS NULL, 'NO_STATE_CODE', NULL),
           if(n_state_codes > 1, 'SEVERAL_STATE_CODES', NULL),
           if(stamp_time IS NULL, 'BAD_STAMP', NULL),
           if(len(names) = 0, 'NO_COLUMNS', NULL)
       ], lambda found: found IS NOT NULL)) AS problem,
       geography_version
FROM declared_snapshots LEFT JOIN state_codes USING (state)
