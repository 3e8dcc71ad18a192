SELECT i.instance_key, MAX(r.started_at) AS last_started_at, COALESCE(bool_or(r.status = 'running'), false) AS has_running
FROM (SELECT DISTINCT instance_key FROM instances WHERE is_active AND deleted_at IS NULL) i
LEFT JOIN load_runs r ON r.instance_key = i.instance_key
GROUP BY i.instance_key
