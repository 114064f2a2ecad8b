-- Subject records, documents and schema of the triples in sol, as CTEs.
excluded AS (
  SELECT unnest(excluded_features) AS predicate FROM job_targets WHERE job_name = '{job}'),
ordered AS (
  SELECT s.*, row_number() OVER (
      PARTITION BY subject, predicate
      ORDER BY source_rank DESC, CASE WHEN kind = 'uri' THEN 0 ELSE 1 END,
               coalesce(value, ''), coalesce(datatype, ''), coalesce(lang, '')) - 1 AS pos
  FROM sol s),
types AS (
  SELECT subj.subject, t.type FROM (SELECT DISTINCT subject FROM sol) subj
  LEFT JOIN (SELECT subject, CASE WHEN kind = 'uri' THEN value END AS type
             FROM ordered WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
               AND pos = 0) t ON t.subject = subj.subject),
cand AS (
  SELECT DISTINCT subject, predicate,
         translate(coalesce(nullif(split_part(predicate, '://', 2), ''), predicate), './', '_:') AS key
  FROM sol WHERE kind = 'literal' AND predicate NOT IN (SELECT predicate FROM excluded)),
winners AS (SELECT subject, key, min(predicate) AS predicate FROM cand GROUP BY subject, key),
feats AS (
  SELECT s.subject AS id, w.key, s.value, row_number() OVER (
      PARTITION BY s.subject, w.key
      ORDER BY s.source_rank DESC, coalesce(s.value, ''), coalesce(s.datatype, ''), coalesce(s.lang, '')) - 1 AS pos
  FROM sol s JOIN winners w ON w.subject = s.subject AND w.predicate = s.predicate
  WHERE s.kind = 'literal'),
docs AS (
  SELECT t.subject AS id, coalesce(t.type, 'none') AS type, f.key, f.pos, f.value
  FROM types t LEFT JOIN feats f ON f.id = t.subject),
props AS (
  SELECT subject, predicate, datatype FROM ordered o
  WHERE kind = 'literal' AND predicate NOT IN (SELECT predicate FROM excluded)
    AND pos = (SELECT min(pos) FROM ordered o2 WHERE o2.subject = o.subject
               AND o2.predicate = o.predicate AND o2.kind = 'literal'))
