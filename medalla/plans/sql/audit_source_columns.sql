-- uses: parsed_lines
WITH expected AS (
  SELECT t.tipo AS tipo_microdados, c.column_name AS expected
  FROM (VALUES ('Matrículas', 'enrol_src'), ('Eficiência Acadêmica', 'efficiency_src'), ('Servidores', 'staff_src'),
               ('Financeiro', 'finance_src')) t(tipo, tab)
  JOIN (SELECT DISTINCT table_name, column_name FROM information_schema.columns) c ON c.table_name = t.tab
  WHERE c.column_name NOT IN ('raw_record_id', 'run_id', 'instance_key', 'download_id', 'record_hash', 'source_record_id',
    'source_row_number', 'source_file_name', 'source_file_sha256', 'source_url', 'ano_base', 'tipo_microdados', 'ingested_at')),
files AS (
  SELECT DISTINCT p.download_id, p.names, d.tipo_microdados
  FROM parsed_lines p JOIN file_downloads d ON d.download_id = p.download_id
  WHERE d.tipo_microdados IN (SELECT tipo_microdados FROM expected)),
cells AS (
  SELECT f.download_id, f.tipo_microdados, f.names[pos] AS name, pos
  FROM (SELECT *, UNNEST(range(1, length(names) + 1)) AS pos FROM files) f),
present AS (
  SELECT c.download_id, c.pos, COALESCE(e.expected, c.name) AS column_name, e.expected IS NOT NULL AS known
  FROM cells c LEFT JOIN expected e
    ON e.tipo_microdados = c.tipo_microdados AND replace(e.expected, '_', '') = replace(c.name, '_', '')),
filled AS (
  SELECT p.download_id, c.column_name, count(DISTINCT p.source_row_number) AS n
  FROM parsed_lines p JOIN present c ON c.download_id = p.download_id
  WHERE NULLIF(regexp_replace(p.cells[c.pos], '^\s+|\s+$', '', 'g'), '') IS NOT NULL
  GROUP BY ALL),
listed AS (
  SELECT download_id, column_name, CASE WHEN bool_or(known) THEN 'landed' ELSE 'dropped' END AS status
  FROM present GROUP BY ALL
  UNION ALL
  SELECT f.download_id, e.expected, 'missing'
  FROM files f JOIN expected e ON e.tipo_microdados = f.tipo_microdados
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.download_id = f.download_id AND p.column_name = e.expected))
SELECT l.download_id, l.column_name, l.status, COALESCE(f.n, 0) AS filled_values
FROM listed l LEFT JOIN filled f ON f.download_id = l.download_id AND f.column_name = l.column_name
