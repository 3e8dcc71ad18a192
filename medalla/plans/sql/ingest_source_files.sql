-- uses: parsed_lines
WITH x AS (
  SELECT p.download_id, p.source_row_number, p.cells, p.names, UNNEST(range(1, length(p.names) + 1)) AS pos
  FROM parsed_lines p),
f AS (SELECT DISTINCT ON (download_id) download_id, run_id, ano_base, tipo_microdados FROM file_downloads)
SELECT x.download_id, x.source_row_number, CAST(x.pos AS INTEGER) AS column_position, x.names[x.pos] AS column_name,
       NULLIF(regexp_replace(x.cells[x.pos], '^\s+|\s+$', '', 'g'), '') AS value,
       f.run_id, f.ano_base, f.tipo_microdados
FROM x LEFT JOIN f ON f.download_id = x.download_id
