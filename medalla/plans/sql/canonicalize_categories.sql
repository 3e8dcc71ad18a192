WITH known(column_name, canonical_value, k) AS (
  SELECT column_name, v, strip_accents(lower(trim(v))) FROM (VALUES
    ('sexo', 'F'), ('sexo', 'M'), ('sexo', 'S'), ('sexo', 'I'),
    ('cor_raca', 'Amarela'), ('cor_raca', 'Branca'), ('cor_raca', 'Indígena'), ('cor_raca', 'Parda'),
    ('cor_raca', 'Preta'), ('cor_raca', 'Não declarada'), ('cor_raca', 'S/I'),
    ('modalidade_de_ensino', 'Educação Presencial'), ('modalidade_de_ensino', 'Educação a Distância'),
    ('turno', 'Matutino'), ('turno', 'Vespertino'), ('turno', 'Noturno'), ('turno', 'Integral'),
    ('turno', 'Não se aplica'), ('turno', 'Sem Informação')) t(column_name, v)
  UNION ALL
  SELECT 'sexo', c, k FROM (VALUES ('F', 'feminino'), ('F', 'mulher'), ('M', 'masculino'), ('M', 'homem')) s(c, k)),
raw AS (
  SELECT 'sexo' AS column_name, sexo AS raw_value FROM enrol_src
  UNION ALL SELECT 'cor_raca', cor_raca FROM enrol_src
  UNION ALL SELECT 'modalidade_de_ensino', modalidade_de_ensino FROM enrol_src
  UNION ALL SELECT 'turno', turno FROM enrol_src),
g AS (SELECT column_name, raw_value, COUNT(*) AS rows FROM raw WHERE raw_value IS NOT NULL GROUP BY 1, 2)
SELECT g.column_name, g.raw_value, k.canonical_value, g.rows
FROM g LEFT JOIN known k ON k.column_name = g.column_name AND k.k = strip_accents(lower(trim(g.raw_value)))
