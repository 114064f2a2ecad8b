WITH {solutions:org_index},
tt AS (SELECT subject, count(DISTINCT object) AS n_types, count(*) AS n_values FROM sol
       WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' GROUP BY subject)
SELECT tt.subject, tt.n_types, tt.n_values, t.type AS chosen_type
FROM tt JOIN types t ON t.subject = tt.subject WHERE tt.n_types >= 2
