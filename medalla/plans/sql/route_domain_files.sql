SELECT download_id, tipo_microdados,
  CASE tipo_microdados WHEN 'Matrículas' THEN 'enrol_src' WHEN 'Eficiência Acadêmica' THEN 'efficiency_src'
       WHEN 'Servidores' THEN 'staff_src' WHEN 'Financeiro' THEN 'finance_src' ELSE 'quarantine' END AS target,
  CASE WHEN tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica', 'Servidores', 'Financeiro') THEN NULL
       ELSE 'unsupported_domain' END AS error_type
FROM file_downloads
