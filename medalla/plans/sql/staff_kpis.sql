-- uses: staff_headcount
SELECT CAST(COALESCE(SUM(servidores), 0) AS BIGINT) AS servidores, COUNT(DISTINCT instituicao) AS instituicoes,
       COUNT(DISTINCT titulacao) AS titulacoes, COUNT(DISTINCT vinculo_carreira) AS vinculos
FROM staff_headcount
