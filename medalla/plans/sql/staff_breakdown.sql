-- uses: staff_headcount
SELECT titulacao AS valor, CAST(SUM(servidores) AS BIGINT) AS servidores FROM staff_headcount GROUP BY 1
