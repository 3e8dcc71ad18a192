parsed_lines AS (
  WITH h AS (
    SELECT download_id,
           CASE WHEN length(line_text) - length(replace(line_text, ';', '')) > length(line_text) - length(replace(line_text, ',', ''))
                THEN ';' ELSE ',' END AS delim,
           line_text
    FROM source_lines WHERE line_number = 1),
  hc AS (
    SELECT download_id, delim,
           list_transform(
             CASE WHEN delim = ';' THEN regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"|[^;]*)', 1)
                  ELSE regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
             lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                       THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS header
    FROM h),
  layout AS (
    SELECT download_id, delim, header,
           list_transform(header, lambda c: COALESCE(NULLIF(trim(regexp_replace(
               lower(regexp_replace(strip_accents(trim(c)), '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', '_', 'g'), '_'), ''),
             'coluna')) AS names
    FROM hc),
  d AS (
    SELECT download_id, line_number, line_text,
           row_number() OVER (PARTITION BY download_id ORDER BY line_number) AS source_row_number
    FROM source_lines WHERE line_number > 1 AND line_text <> '')
  SELECT d.download_id, d.line_number, d.line_text, CAST(d.source_row_number AS INTEGER) AS source_row_number,
         l.header, l.names, l.delim,
         list_transform(
           CASE WHEN l.delim = ';' THEN regexp_extract_all(';' || d.line_text, ';("(?:[^"]|"")*"|[^;]*)', 1)
                ELSE regexp_extract_all(',' || d.line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                     THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
  FROM d JOIN layout l ON l.download_id = d.download_id
)
