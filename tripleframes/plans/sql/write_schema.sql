WITH {solutions:org_index},
tp AS (SELECT t.type AS name, p.predicate, p.datatype FROM props p JOIN types t ON t.subject = p.subject),
defined AS (SELECT name, predicate, min(datatype) AS datatype FROM tp GROUP BY name, predicate),
sch AS (
  SELECT name, predicate, datatype FROM defined
  UNION ALL
  SELECT DISTINCT t.type, NULL, NULL FROM types t
  WHERE NOT EXISTS (SELECT 1 FROM defined d WHERE d.name IS NOT DISTINCT FROM t.type)),
keyed AS (
  SELECT coalesce(name, 'none') AS name, predicate, datatype,
         translate(coalesce(nullif(split_part(predicate, '://', 2), ''), predicate), './', '_:') AS key
  FROM sch),
rows AS (
  SELECT name, key, arg_min(datatype, predicate) AS datatype FROM keyed
  WHERE predicate IS NOT NULL GROUP BY name, key
  UNION ALL
  SELECT name, NULL, NULL FROM keyed WHERE predicate IS NULL)
SELECT 'schemas/' || replace((SELECT document_target FROM job_targets WHERE job_name = 'org_index'), '/', ':') AS target,
       name, key, datatype FROM rows
