WITH {solutions:org_index}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY value) - 1 AS pos, value
FROM feats WHERE key LIKE '%label'
