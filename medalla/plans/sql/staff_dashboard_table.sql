-- uses: staff_headcount
SELECT run_id, instance_key, ano, instituicao, regiao, classe, jornada_trabalho, titulacao, vinculo_carreira,
       vinculo_contrato, vinculo_professor, CAST(SUM(servidores) AS BIGINT) AS servidores,
       CAST(SUM(total_registros) AS DECIMAL(28,6)) AS total_registros
FROM staff_headcount
GROUP BY ALL
