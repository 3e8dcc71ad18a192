SELECT run_id, error_type, COUNT(*) AS rows, COUNT(DISTINCT download_id) AS files, MIN(created_at) AS first_at,
       MAX(created_at) AS last_at
FROM quarantine GROUP BY 1, 2
