SELECT download_id, run_id, tipo_microdados, ano_base,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY
         CASE tipo_microdados WHEN 'Matrículas' THEN 1 WHEN 'Eficiência Acadêmica' THEN 2 WHEN 'Servidores' THEN 3
                              WHEN 'Financeiro' THEN 4 ELSE 5 END, ano_base, download_id) AS INTEGER) AS batch_order
FROM file_downloads WHERE status = 'success'
