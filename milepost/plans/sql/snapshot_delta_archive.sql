-- What the archive must hold and restore for each download, taken from the originals.
SELECT state, table_name, n_added, n_removed, n_rows, count(DISTINCT tmc) AS n_segments,
       coalesce(sum(aadt), 0)::BIGINT AS aadt_sum
FROM road_snapshots LEFT JOIN download_rows USING (state, table_name)
WHERE family = 'tmc_identification'
GROUP BY ALL
