-- uses: fast_enrolment, efficiency_status, staff_headcount, finance_execution
SELECT run_id, instance_key, 'matriculas' AS dominio, 'matriculas' AS indicador, ano, instituicao, regiao, uf, municipio,
       CAST(SUM(matriculas) AS DECIMAL(28,6)) AS valor
FROM fast_enrolment GROUP BY run_id, instance_key, ano, instituicao, regiao, uf, municipio
UNION ALL
SELECT run_id, instance_key, 'eficiencia', 'registros', ano, instituicao, regiao, uf, municipio,
       CAST(SUM(registros) AS DECIMAL(28,6))
FROM efficiency_status GROUP BY run_id, instance_key, ano, instituicao, regiao, uf, municipio
UNION ALL
SELECT run_id, instance_key, 'servidores', 'total_registros', ano, instituicao, regiao, NULL, NULL,
       CAST(SUM(total_registros) AS DECIMAL(28,6))
FROM staff_headcount GROUP BY run_id, instance_key, ano, instituicao, regiao
UNION ALL
SELECT run_id, instance_key, 'financeiro', 'liquidacoes_totais', ano, nome_uo, NULL, NULL, NULL,
       CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6))
FROM finance_execution GROUP BY run_id, instance_key, ano, nome_uo
