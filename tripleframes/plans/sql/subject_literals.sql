WITH {solutions:org_index},
lit AS (
  SELECT subject, predicate, value, datatype, lang, row_number() OVER (
      PARTITION BY subject, predicate
      ORDER BY source_rank DESC, coalesce(value, ''), coalesce(datatype, ''), coalesce(lang, '')) - 1 AS pos
  FROM sol WHERE kind = 'literal')
SELECT subject, predicate, pos, value, datatype, lang FROM lit
UNION ALL
SELECT DISTINCT subject, predicate, NULL, NULL, NULL, NULL FROM sol s
WHERE NOT EXISTS (SELECT 1 FROM sol t WHERE t.subject = s.subject
                  AND t.predicate = s.predicate AND t.kind = 'literal')
