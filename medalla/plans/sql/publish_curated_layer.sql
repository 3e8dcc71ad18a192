-- uses: staged_all, staged_enrolment, efficiency_status, staff_headcount, finance_execution, fast_enrolment
SELECT 'ingestion_admin' AS relation_name, (SELECT COUNT(*) FROM load_runs) AS row_count
UNION ALL SELECT 'data_quality_by_run',
  (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, tipo_microdados FROM staged_all))
UNION ALL SELECT 'enrolment_profile', (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, instituicao, regiao,
  uf, municipio, sexo, cor_raca, renda_familiar, faixa_etaria, situacao_matricula FROM staged_enrolment))
UNION ALL SELECT 'enrolment_offer', (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, instituicao, regiao,
  uf, municipio, modalidade_ensino, tipo_curso, tipo_oferta, turno, eixo_tecnologico, subeixo_tecnologico, nome_curso
  FROM staged_enrolment))
UNION ALL SELECT 'efficiency_status', (SELECT COUNT(*) FROM efficiency_status)
UNION ALL SELECT 'staff_headcount', (SELECT COUNT(*) FROM staff_headcount)
UNION ALL SELECT 'finance_execution', (SELECT COUNT(*) FROM finance_execution)
UNION ALL SELECT 'enrolment_dashboard_table', (SELECT COUNT(*) FROM fast_enrolment)
UNION ALL SELECT 'kpi_summary_long',
  (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, instituicao, regiao, uf, municipio FROM fast_enrolment))
  + (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, instituicao, regiao, uf, municipio FROM efficiency_status))
  + (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, instituicao, regiao FROM staff_headcount))
  + (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, nome_uo FROM finance_execution))
UNION ALL SELECT 'efficiency_dashboard_table', (SELECT COUNT(*) FROM efficiency_status)
UNION ALL SELECT 'staff_dashboard_table', (SELECT COUNT(*) FROM (SELECT DISTINCT run_id, instance_key, ano, instituicao,
  regiao, classe, jornada_trabalho, titulacao, vinculo_carreira, vinculo_contrato, vinculo_professor FROM staff_headcount))
UNION ALL SELECT 'finance_dashboard_table', (SELECT COUNT(*) FROM finance_execution)
UNION ALL SELECT 'ingestion_dashboard', (SELECT COUNT(*) FROM load_runs)
