WITH {solutions:org_index},
grp AS (
  SELECT id, 'labelsGroup' AS field, value FROM feats WHERE key LIKE '%label'
  UNION ALL
  SELECT id, 'namesGroup' AS field, value FROM feats WHERE key LIKE '%:name')
SELECT id, type, 'features' AS field, key, pos, value FROM docs
UNION ALL
SELECT g.id, t.type, g.field, NULL AS key,
       row_number() OVER (PARTITION BY g.id, g.field ORDER BY g.value) - 1 AS pos, g.value
FROM grp g JOIN (SELECT DISTINCT id, type FROM docs) t ON t.id = g.id
