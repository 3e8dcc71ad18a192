WITH pairs AS (SELECT DISTINCT instance_key, tipo_microdados FROM selections WHERE is_active),
cand AS (
  SELECT r.instance_key, d.tipo_microdados, r.run_id, r.status, r.run_summary_json,
         row_number() OVER (PARTITION BY r.instance_key, d.tipo_microdados
                            ORDER BY COALESCE(d.finished_at, d.started_at, r.finished_at, r.started_at) DESC NULLS FIRST,
                                     r.run_id DESC) AS rn
  FROM file_downloads d JOIN load_runs r ON r.run_id = d.run_id),
l AS (SELECT * FROM cand WHERE rn = 1),
c AS (
  SELECT p.instance_key, p.tipo_microdados, l.run_id, l.status AS run_status,
         COALESCE(TRY_CAST(json_extract_string(l.run_summary_json, '$.raw.records') AS BIGINT), 0) AS raw_count,
         COALESCE(TRY_CAST(json_extract_string(l.run_summary_json, '$.staging.deduplicated_count') AS BIGINT), 0) AS staging_count,
         COALESCE(TRY_CAST(json_extract_string(l.run_summary_json, '$.curated.relations') AS BIGINT), 0) AS curated_count
  FROM pairs p LEFT JOIN l ON l.instance_key = p.instance_key AND l.tipo_microdados = p.tipo_microdados)
SELECT *, CASE
  WHEN run_id IS NULL THEN 'missing'
  WHEN curated_count > 0 THEN 'curated_ready'
  WHEN staging_count > 0 THEN 'staging_ready'
  WHEN lower(run_status) IN ('running', 'queued') THEN 'running'
  WHEN lower(run_status) IN ('ok', 'success', 'cataloged') AND raw_count > 0 THEN 'raw_loaded'
  WHEN lower(run_status) IN ('ok', 'success', 'cataloged') THEN 'validated'
  WHEN lower(run_status) = 'error' THEN 'error'
  ELSE 'missing' END AS operational_status
FROM c
