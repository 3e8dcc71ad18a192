WITH ev AS (SELECT DISTINCT * FROM step_events),
per_run AS (
  SELECT run_id, MAX(event_at) AS last_event_at,
         arg_max(task_id, (event_at, event_id)) FILTER (WHERE status = 'success') AS latest_success_stage,
         arg_max(status, (event_at, event_id)) AS latest_status
  FROM ev GROUP BY 1),
per_stage AS (SELECT run_id, task_id, arg_max(status, (event_at, event_id)) AS status FROM ev GROUP BY 1, 2),
stages AS (SELECT run_id, map(list(task_id ORDER BY task_id), list(status ORDER BY task_id)) AS stage_status FROM per_stage GROUP BY 1)
SELECT p.run_id, p.last_event_at, p.latest_success_stage, s.stage_status,
  CASE
    WHEN p.latest_status IN ('queued', 'running') THEN 'running'
    WHEN s.stage_status['build_curated_views'] = 'success' THEN 'curated_ready'
    WHEN s.stage_status['materialize_staging'] = 'success' THEN 'staging_ready'
    WHEN s.stage_status['extract_raw'] = 'success' THEN 'raw_loaded'
    WHEN list_has_any(map_values(s.stage_status), ['failed', 'upstream_failed']) THEN 'failed'
    ELSE 'pending' END AS status
FROM per_run p LEFT JOIN stages s ON s.run_id = p.run_id
