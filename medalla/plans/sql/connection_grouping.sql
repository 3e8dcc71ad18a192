WITH i AS (SELECT * FROM instances WHERE deleted_at IS NULL),
s AS (SELECT instance_key, COUNT(*) AS n FROM selections WHERE is_active GROUP BY 1)
SELECT i.connection_key, MIN(i.connection_name) AS connection_name, list_sort(list(i.instance_key)) AS instances,
       COUNT(*) AS instance_count, COUNT(*) FILTER (WHERE i.is_active) AS active_instances,
       CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS selection_count
FROM i LEFT JOIN s ON s.instance_key = i.instance_key
GROUP BY i.connection_key
