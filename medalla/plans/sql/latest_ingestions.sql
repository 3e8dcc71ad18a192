-- uses: staged_all
SELECT r.run_id, r.instance_key, r.status, r.raw_record_count, COALESCE(s.n, 0) AS staging_record_count,
       COALESCE(q.n, 0) AS quarantine_count, r.started_at, r.finished_at,
       CAST(ROUND((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM load_runs r
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM staged_all GROUP BY run_id) s ON s.run_id = r.run_id
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM quarantine GROUP BY run_id) q ON q.run_id = r.run_id
ORDER BY r.started_at DESC NULLS LAST, r.run_id DESC
LIMIT 20
