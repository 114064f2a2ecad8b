WITH {solutions:org_index},
tp AS (SELECT t.type AS name, p.predicate, p.datatype FROM props p JOIN types t ON t.subject = p.subject),
defined AS (SELECT name, predicate, min(datatype) AS datatype FROM tp GROUP BY name, predicate)
SELECT name, predicate, datatype FROM defined
UNION ALL
SELECT DISTINCT t.type, NULL, NULL FROM types t
WHERE NOT EXISTS (SELECT 1 FROM defined d WHERE d.name IS NOT DISTINCT FROM t.type)
