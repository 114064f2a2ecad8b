WITH {solutions:org_index},
coll AS (SELECT key FROM cand GROUP BY key HAVING count(DISTINCT predicate) >= 2),
c AS (SELECT * FROM cand WHERE key IN (SELECT key FROM coll)),
m AS (SELECT subject, key, min(predicate) AS mp FROM c GROUP BY subject, key)
SELECT c.key, c.predicate, count(*) AS subjects, count(*) FILTER (WHERE c.predicate > m.mp) AS lost
FROM c JOIN m ON m.subject = c.subject AND m.key = c.key
GROUP BY c.key, c.predicate
