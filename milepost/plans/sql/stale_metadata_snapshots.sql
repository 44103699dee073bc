-- The real changes in each chain of downloads since its newest cached snapshot.
SELECT * FROM cache_statuses
