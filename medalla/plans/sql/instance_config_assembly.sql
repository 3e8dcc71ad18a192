WITH s AS (SELECT * FROM selections WHERE is_active),
a AS (
  SELECT instance_key, list_reverse(list_sort(list(DISTINCT ano_base))) AS anos,
         list_sort(list(DISTINCT configured_microdados_url) FILTER (WHERE configured_microdados_url IS NOT NULL)) AS urls,
         COUNT(*) AS selection_count
  FROM s GROUP BY 1),
t AS (
  SELECT instance_key, list(tipo_microdados ORDER BY r, tipo_microdados) AS tipos
  FROM (SELECT instance_key, tipo_microdados, MIN(selection_rank) AS r FROM s GROUP BY 1, 2) GROUP BY 1)
SELECT i.instance_key, i.connection_key, i.is_active, COALESCE(a.anos, []) AS anos, COALESCE(t.tipos, []) AS tipos,
       COALESCE(a.urls, []) AS urls, COALESCE(a.selection_count, 0) AS selection_count
FROM instances i LEFT JOIN a ON a.instance_key = i.instance_key LEFT JOIN t ON t.instance_key = i.instance_key
