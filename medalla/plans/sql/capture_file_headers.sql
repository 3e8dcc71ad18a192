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
x AS (SELECT download_id, delim, header, UNNEST(range(1, length(header) + 1)) AS pos FROM hc)
SELECT download_id, CAST(pos AS INTEGER) AS column_position,
       regexp_replace(header[pos], '^\s+|\s+$', '', 'g') AS column_name,
       COALESCE(NULLIF(trim(regexp_replace(
           lower(regexp_replace(strip_accents(regexp_replace(header[pos], '^\s+|\s+$', '', 'g')), '[^\x00-\x7F]', '', 'g')),
           '[^a-z0-9]+', '_', 'g'), '_'), ''), 'coluna') AS normalized_column_name,
       delim AS delimiter
FROM x
