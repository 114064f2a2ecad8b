WITH t AS (
  SELECT 'entity_graph' AS table_name, subject, object FROM entity_graph
  UNION ALL
  SELECT 'alt_graph', subject, object FROM alt_graph)
SELECT table_name,
  CASE WHEN object IS NULL THEN 'null_object'
       WHEN object.kind IS NULL OR object.kind NOT IN ('uri', 'literal', 'bnode') THEN 'bad_kind'
       WHEN (object.kind IN ('uri', 'bnode') AND (object.datatype IS NOT NULL OR object.lang IS NOT NULL))
         OR (object.kind = 'literal' AND object.datatype IS NULL)
         OR (object.lang IS NOT NULL AND coalesce(object.datatype, '') <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString')
         OR (object.kind = 'bnode' AND NOT coalesce(starts_with(object.value, '_:'), false)) THEN 'bad_term'
       WHEN subject IS NULL OR subject = '' OR regexp_matches(subject, '\s') THEN 'bad_subject'
       ELSE 'ok' END AS reason,
  count(*) AS rows
FROM t GROUP BY 1, 2
