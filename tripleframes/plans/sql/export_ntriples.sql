WITH {triples:org_index},
t AS (
  SELECT DISTINCT subject, predicate, kind, value, datatype, lang FROM base WHERE kind IN ('uri', 'literal')),
escaped AS (
  SELECT *, replace(replace(replace(replace(
      value, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') AS text FROM t)
SELECT DISTINCT CASE WHEN starts_with(subject, '_:') THEN subject ELSE '<' || subject || '>' END
  || ' <' || predicate || '> '
  || CASE WHEN kind = 'uri' THEN '<' || value || '>'
          WHEN lang IS NOT NULL THEN '"' || text || '"@' || lang
          WHEN datatype IS NULL OR datatype = 'http://www.w3.org/2001/XMLSchema#string' THEN '"' || text || '"'
          ELSE '"' || text || '"^^<' || datatype || '>' END || ' .' AS line
FROM escaped WHERE value IS NOT NULL
