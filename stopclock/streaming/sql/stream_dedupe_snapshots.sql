-- The distinct rows of each file.
SELECT DISTINCT * EXCLUDE (snapshot_id, landed_unix) FROM poll_snapshots
