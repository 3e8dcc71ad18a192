-- uses: staged_staff
SELECT ano, instituicao, regiao, classe, jornada_trabalho, titulacao, vinculo_carreira, vinculo_contrato,
       vinculo_professor, COUNT(*) AS servidores, CAST(SUM(numero_registros) AS DECIMAL(28,6)) AS total_registros
FROM staged_staff
GROUP BY ALL
