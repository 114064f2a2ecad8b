WITH {solutions:org_index},
sizes AS (SELECT subject, count(*) AS n_values, count(DISTINCT predicate) AS n_predicates
          FROM sol GROUP BY subject)
SELECT row_number() OVER (ORDER BY n_values DESC, subject) AS rank, subject, n_values, n_predicates
FROM sizes ORDER BY n_values DESC, subject LIMIT 100
