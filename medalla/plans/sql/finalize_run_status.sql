-- uses: current_steps
WITH s AS (
  SELECT run_id, bool_or(status IN ('failed', 'upstream_failed')) AS any_failed, bool_and(status = 'success') AS all_ok
  FROM current_steps GROUP BY 1),
d AS (SELECT run_id, COUNT(*) AS n FROM file_downloads WHERE status = 'running' GROUP BY 1),
f AS (
  SELECT r.run_id, CASE WHEN COALESCE(s.any_failed, false) THEN 'failed' WHEN COALESCE(s.all_ok, false) THEN 'success'
                       ELSE 'running' END AS final_status, d.n
  FROM load_runs r LEFT JOIN s ON s.run_id = r.run_id LEFT JOIN d ON d.run_id = r.run_id)
SELECT run_id, final_status, CAST(CASE WHEN final_status = 'failed' THEN COALESCE(n, 0) ELSE 0 END AS BIGINT) AS downloads_marked_failed
FROM f
