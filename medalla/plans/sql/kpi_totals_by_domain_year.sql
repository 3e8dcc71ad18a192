-- uses: fast_enrolment, efficiency_status, staff_headcount, finance_execution
WITH long AS (
  SELECT 'matriculas' AS dominio, 'matriculas' AS indicador, ano, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS valor
  FROM fast_enrolment GROUP BY run_id, instance_key, ano, instituicao, regiao, uf, municipio
  UNION ALL
  SELECT 'eficiencia', 'registros', ano, CAST(SUM(registros) AS DECIMAL(28,6))
  FROM efficiency_status GROUP BY run_id, instance_key, ano, instituicao, regiao, uf, municipio
  UNION ALL
  SELECT 'servidores', 'total_registros', ano, CAST(SUM(total_registros) AS DECIMAL(28,6))
  FROM staff_headcount GROUP BY run_id, instance_key, ano, instituicao, regiao
  UNION ALL
  SELECT 'financeiro', 'liquidacoes_totais', ano, CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6))
  FROM finance_execution GROUP BY run_id, instance_key, ano, nome_uo)
SELECT dominio, indicador, ano, COUNT(*) AS linhas, CAST(SUM(valor) AS DECIMAL(28,6)) AS total,
       CAST(AVG(valor) AS DECIMAL(38,6)) AS media
FROM long GROUP BY 1, 2, 3
