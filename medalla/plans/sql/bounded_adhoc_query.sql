WITH q AS (
  SELECT instituicao, ano_base, COUNT(*) AS linhas FROM enrol_src
  GROUP BY instituicao, ano_base ORDER BY linhas DESC, instituicao, ano_base)
SELECT *, (SELECT COUNT(*) FROM q) > 500 AS truncated FROM q LIMIT 500
