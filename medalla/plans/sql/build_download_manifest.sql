WITH d AS (
  SELECT run_id, selection_rank, download_id,
         json_object('ano_base', ano_base, 'content_type', content_type, 'download_id', download_id,
                     'microdados_url', microdados_url, 'row_count', row_count_raw, 'selection_rank', selection_rank,
                     'size_bytes', size_bytes, 'source_file_name', source_file_name,
                     'source_file_sha256', source_file_sha256, 'status', status, 'tipo_microdados', tipo_microdados) AS item,
         row_count_raw
  FROM file_downloads),
g AS (
  SELECT run_id, COUNT(*) AS download_count, COALESCE(SUM(row_count_raw), 0) AS row_count_total,
         '{"download_count":' || COUNT(*) || ',"downloads":[' || string_agg(item::VARCHAR, ',' ORDER BY selection_rank, download_id)
         || '],"row_count_total":' || COALESCE(SUM(row_count_raw), 0) || ',"run_id":' || to_json(run_id) || '}' AS manifest_json
  FROM d GROUP BY run_id)
SELECT run_id, download_count, row_count_total, manifest_json, sha256(manifest_json) AS manifest_sha256 FROM g
