WITH {solutions:org_index}
SELECT subject, predicate, count(*) AS n_values FROM sol
WHERE predicate NOT IN (SELECT predicate FROM excluded)
GROUP BY subject, predicate
