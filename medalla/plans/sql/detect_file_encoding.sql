WITH s AS (
  SELECT download_id, SUM(octet_length(encode(line_text)) + 1) AS total,
         bool_or(line_number = 1 AND starts_with(line_text, chr(65279))) AS bom
  FROM source_lines WHERE line_number <= 65536 GROUP BY 1)
SELECT download_id, CASE WHEN bom THEN 'utf-8-sig' ELSE 'utf-8' END AS encoding,
       CAST(LEAST(total, 65536) AS INTEGER) AS sample_bytes
FROM s
