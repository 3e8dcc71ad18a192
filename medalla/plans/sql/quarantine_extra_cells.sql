-- uses: parsed_lines
SELECT download_id, source_row_number, 'csv_extra_columns' AS error_type,
       cells[length(header) + 1:] AS extra_values, line_text AS raw_line_text
FROM parsed_lines
WHERE length(cells) > length(header)
