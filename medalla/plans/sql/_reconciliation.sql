-- uses: raw_lineage
reconciliation AS (
  SELECT d.download_id, d.run_id, d.tipo_microdados, d.source_file_name, d.row_count_raw AS manifest_rows,
         COALESCE(l.n, 0) AS landed_rows,
         CASE WHEN d.row_count_raw = COALESCE(l.n, 0) THEN 'OK' ELSE 'DIVERGENTE' END AS status
  FROM file_downloads d
  LEFT JOIN (SELECT download_id, COUNT(*) AS n FROM raw_lineage GROUP BY 1) l ON l.download_id = d.download_id
  WHERE d.status = 'success'
)
