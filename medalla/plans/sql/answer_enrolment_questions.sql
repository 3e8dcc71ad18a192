-- uses: staged_enrolment
WITH q AS (
  SELECT question_id,
         TRY_CAST(NULLIF(regexp_extract(question_text, '(?:^|[^\p{L}\p{N}_])((?:19|20)[0-9]{2})(?:$|[^\p{L}\p{N}_])', 1), '') AS INTEGER) AS ano,
         NULLIF(regexp_extract(upper(question_text), '(?:^|[^\p{L}\p{N}_])(IF[A-Z0-9]{2,})(?:$|[^\p{L}\p{N}_])', 1), '') AS instituicao
  FROM questions WHERE contains(lower(strip_accents(question_text)), 'matricula'))
SELECT question_id, ano, instituicao,
       (SELECT NULLIF(COUNT(*), 0) FROM staged_enrolment e
        WHERE (q.ano IS NULL OR e.ano = q.ano) AND (q.instituicao IS NULL OR e.instituicao = q.instituicao)) AS total_matriculas
FROM q
