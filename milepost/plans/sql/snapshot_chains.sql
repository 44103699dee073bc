-- Every snapshot with its place in its chain.
SELECT * FROM snapshots
