WITH raw AS (
  SELECT run_id, record_hash FROM enrol_src UNION ALL SELECT run_id, record_hash FROM efficiency_src
  UNION ALL SELECT run_id, record_hash FROM staff_src UNION ALL SELECT run_id, record_hash FROM finance_src),
r AS (SELECT run_id, COUNT(*) AS n, COUNT(DISTINCT record_hash) AS d FROM raw GROUP BY 1),
f AS (SELECT run_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'success') AS s FROM file_downloads GROUP BY 1)
SELECT l.run_id, l.instance_key, l.status, COALESCE(r.n, 0) AS loaded_rows, COALESCE(r.d, 0) AS distinct_payloads,
       COALESCE(f.n, 0) AS downloads, COALESCE(f.s, 0) AS successful_downloads
FROM load_runs l LEFT JOIN r ON r.run_id = l.run_id LEFT JOIN f ON f.run_id = l.run_id
