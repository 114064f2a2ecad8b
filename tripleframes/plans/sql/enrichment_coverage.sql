WITH {solutions:org_index},
e AS (SELECT DISTINCT subject FROM sol WHERE role = 'entity'),
x AS (SELECT DISTINCT subject FROM sol WHERE role <> 'entity')
SELECT (SELECT count(*) FROM e) AS entity_subjects,
       (SELECT count(*) FROM e WHERE subject IN (SELECT subject FROM x)) AS enriched,
       (SELECT count(*) FROM x WHERE subject NOT IN (SELECT subject FROM e)) AS enrichment_only
