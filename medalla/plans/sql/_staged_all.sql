-- uses: staged_enrolment, staged_efficiency, staged_staff, staged_finance
staged_all AS (
  SELECT run_id, instance_key, 'Matrículas' AS tipo_microdados, instituicao, uf, sexo, cor_raca, renda_familiar,
         faixa_etaria, total_inscritos, CAST(NULL AS DECIMAL(28,6)) AS numero_registros,
         CAST(NULL AS DECIMAL(28,6)) AS liquidacoes_totais
  FROM staged_enrolment
  UNION ALL
  SELECT run_id, instance_key, 'Eficiência Acadêmica', instituicao, uf, sexo, cor_raca, renda_familiar, faixa_etaria,
         NULL, NULL, NULL
  FROM staged_efficiency
  UNION ALL
  SELECT run_id, instance_key, 'Servidores', instituicao, uf, NULL, NULL, NULL, NULL, NULL, numero_registros, NULL
  FROM staged_staff
  UNION ALL
  SELECT run_id, instance_key, 'Financeiro', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, liquidacoes_totais
  FROM staged_finance
)
