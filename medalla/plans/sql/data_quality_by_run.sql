-- uses: staged_all
SELECT run_id, instance_key, tipo_microdados, COUNT(*) AS registros,
  COUNT(*) FILTER (WHERE tipo_microdados <> 'Financeiro' AND instituicao IS NULL) AS registros_sem_instituicao,
  COUNT(*) FILTER (WHERE tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica') AND uf IS NULL) AS registros_sem_uf,
  COUNT(*) FILTER (WHERE tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica') AND sexo IS NULL) AS registros_sem_sexo,
  COUNT(*) FILTER (WHERE tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica') AND cor_raca IS NULL) AS registros_sem_cor_raca,
  COUNT(*) FILTER (WHERE tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica') AND renda_familiar IS NULL) AS registros_sem_renda_familiar,
  COUNT(*) FILTER (WHERE tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica') AND faixa_etaria IS NULL) AS registros_sem_faixa_etaria,
  COUNT(*) FILTER (WHERE tipo_microdados = 'Financeiro' AND liquidacoes_totais IS NULL) AS registros_financeiros_sem_valor,
  COUNT(*) FILTER (WHERE tipo_microdados = 'Servidores' AND numero_registros IS NULL) AS registros_servidores_sem_quantidade,
  CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE tipo_microdados <> 'Financeiro' AND instituicao IS NULL) / COUNT(*), 2) AS DECIMAL(5,2)) AS pct_sem_instituicao,
  CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE tipo_microdados IN ('Matrículas', 'Eficiência Acadêmica') AND uf IS NULL) / COUNT(*), 2) AS DECIMAL(5,2)) AS pct_sem_uf
FROM staged_all
GROUP BY run_id, instance_key, tipo_microdados
