WITH {solutions:org_index}
SELECT r.role, coalesce(c.triples, 0) AS triples
FROM (VALUES ('entity'), ('enrichment')) r(role)
LEFT JOIN (SELECT CASE WHEN role = 'entity' THEN 'entity' ELSE 'enrichment' END AS role,
                  count(*) AS triples FROM sol GROUP BY 1) c ON c.role = r.role
