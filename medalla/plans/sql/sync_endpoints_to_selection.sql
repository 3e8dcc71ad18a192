WITH w AS (SELECT DISTINCT instance_key, tipo_microdados FROM selections WHERE is_active),
k AS (SELECT DISTINCT instance_key, tipo_microdados FROM file_downloads),
u AS (SELECT * FROM w UNION SELECT * FROM k)
SELECT u.instance_key, u.tipo_microdados,
       EXISTS (SELECT 1 FROM w WHERE w.instance_key IS NOT DISTINCT FROM u.instance_key
                                 AND w.tipo_microdados IS NOT DISTINCT FROM u.tipo_microdados) AS is_active,
       CASE WHEN EXISTS (SELECT 1 FROM w WHERE w.instance_key IS NOT DISTINCT FROM u.instance_key
                                           AND w.tipo_microdados IS NOT DISTINCT FROM u.tipo_microdados)
            THEN 'selection' ELSE 'history' END AS selection_source
FROM u
