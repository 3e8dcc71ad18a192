-- uses: raw_lineage
SELECT run_id, tipo_microdados, source_file_name, COUNT(*) AS rows, COUNT(DISTINCT source_row_number) AS distinct_row_numbers,
       MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM raw_lineage GROUP BY 1, 2, 3
