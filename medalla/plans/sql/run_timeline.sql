-- uses: current_steps
SELECT c.run_id, r.instance_key, c.task_id, c.map_index, c.status, c.started_at, c.finished_at,
       COALESCE(c.finished_at, c.started_at) AS event_time
FROM current_steps c JOIN (SELECT DISTINCT ON (run_id) run_id, instance_key FROM load_runs) r ON r.run_id = c.run_id
WHERE c.task_id <> 'register_run'
ORDER BY event_time DESC NULLS FIRST, c.task_id, c.map_index NULLS FIRST
