-- uses: staged_staff
staff_headcount AS (
  SELECT run_id, instance_key, ano, instituicao, regiao, classe, jornada_trabalho, titulacao, rsc, vinculo_carreira,
         vinculo_contrato, vinculo_professor, COUNT(*) AS servidores,
         CAST(SUM(numero_registros) AS DECIMAL(28,6)) AS total_registros
  FROM staged_staff
  GROUP BY ALL
)
