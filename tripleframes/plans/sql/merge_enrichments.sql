WITH {solutions:org_index}
SELECT subject, count(*) FILTER (WHERE role = 'entity') AS entity_triples,
       count(*) FILTER (WHERE role <> 'entity') AS enrichment_triples
FROM sol GROUP BY subject
