WITH landed AS (
  SELECT download_id, source_row_number, raw_record_id, instituicao AS name FROM enrol_src
  UNION ALL
  SELECT download_id, source_row_number, raw_record_id, instituicao AS name FROM efficiency_src
  UNION ALL
  SELECT download_id, source_row_number, raw_record_id, instituicao AS name FROM staff_src
  UNION ALL
  SELECT download_id, source_row_number, raw_record_id, nome_uo AS name FROM finance_src),
once AS (
  SELECT download_id, NULLIF(lower(strip_accents(trim(arg_max(COALESCE(name, ''), raw_record_id)))), '') AS instituicao
  FROM landed GROUP BY download_id, source_row_number),
files AS (
  SELECT download_id, microdados_url, lag(download_id) OVER (PARTITION BY microdados_url ORDER BY started_at, download_id) AS previous_download_id
  FROM file_downloads WHERE status = 'success' AND download_id IN (SELECT download_id FROM once)),
found AS (
  SELECT DISTINCT f.*, o.instituicao FROM files f JOIN once o ON o.download_id IN (f.download_id, f.previous_download_id)
  WHERE previous_download_id IS NOT NULL),
counted AS (
  SELECT *, (SELECT COUNT(*) FROM once o WHERE o.download_id = f.previous_download_id AND o.instituicao IS NOT DISTINCT FROM f.instituicao) AS rows_before,
         (SELECT COUNT(*) FROM once o WHERE o.download_id = f.download_id AND o.instituicao IS NOT DISTINCT FROM f.instituicao) AS rows_now
  FROM found f)
SELECT download_id, instituicao, previous_download_id, microdados_url, rows_before, rows_now,
       CASE WHEN rows_before > 0 THEN CAST(sign(rows_now - rows_before) * ((20000 * abs(rows_now - rows_before) + rows_before) // (2 * rows_before)) / 100 AS DECIMAL(28,2)) END AS change_pct
FROM counted
