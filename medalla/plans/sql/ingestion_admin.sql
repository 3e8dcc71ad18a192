-- uses: staged_all
SELECT r.run_id, r.instance_key, i.connection_key, i.connection_name, r.dag_id, r.dag_run_id, r.trigger_mode,
       r.requested_by, r.logical_date, r.status, r.catalog_entry_count, r.selected_download_count, r.raw_record_count,
       COALESCE(s.n, 0) AS staging_record_count, COALESCE(p.n, 0) AS package_count, COALESCE(q.n, 0) AS quarantine_count,
       r.started_at, r.finished_at,
       CAST(ROUND((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds,
       r.error_message, r.run_summary_json
FROM load_runs r
LEFT JOIN (SELECT DISTINCT ON (instance_key) instance_key, connection_key, connection_name FROM instances) i
  ON i.instance_key = r.instance_key
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM staged_all GROUP BY run_id) s ON s.run_id = r.run_id
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM (SELECT DISTINCT run_id, task_id, map_index FROM step_events) GROUP BY run_id) p
  ON p.run_id = r.run_id
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM quarantine GROUP BY run_id) q ON q.run_id = r.run_id
