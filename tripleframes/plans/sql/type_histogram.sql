WITH {solutions:org_index},
d AS (SELECT id, type, max(CASE WHEN key IS NOT NULL THEN 1 ELSE 0 END) AS f FROM docs GROUP BY id, type)
SELECT type, count(*) AS documents, sum(f) AS with_features FROM d GROUP BY type
