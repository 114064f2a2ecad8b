WITH {solutions:org_index},
tp AS (SELECT coalesce(t.type, 'none') AS type, p.predicate, p.datatype
       FROM props p JOIN types t ON t.subject = p.subject),
c AS (SELECT type, predicate, datatype, count(*) AS subjects FROM tp GROUP BY 1, 2, 3),
k AS (SELECT type, predicate, count(*) AS n, min(datatype) AS mn FROM c GROUP BY 1, 2)
SELECT c.type, c.predicate, c.datatype, c.subjects, c.datatype = k.mn AS chosen
FROM c JOIN k ON k.type = c.type AND k.predicate = c.predicate WHERE k.n >= 2
