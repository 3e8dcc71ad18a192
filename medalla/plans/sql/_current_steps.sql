current_steps AS (
  SELECT run_id, task_id, MAX(map_index) AS map_index,
         arg_max(status, (event_at, event_id)) AS status,
         MIN(started_at) AS started_at, MAX(finished_at) AS finished_at,
         arg_max(records_affected, (event_at, event_id)) FILTER (WHERE records_affected IS NOT NULL) AS records_affected,
         arg_max(error_message, (event_at, event_id)) FILTER (WHERE error_message IS NOT NULL) AS error_message,
         MAX(event_at) AS last_event_at
  FROM step_events
  GROUP BY run_id, task_id, COALESCE(map_index, -1)
)
