WITH {solutions:org_index}
SELECT id, type, CAST(count(DISTINCT key) AS INTEGER) AS n_fields, count(value) AS n_values
FROM docs GROUP BY id, type
