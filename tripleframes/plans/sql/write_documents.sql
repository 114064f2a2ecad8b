WITH {solutions:org_index},
per_key AS (
  SELECT id, key, list(value ORDER BY pos) AS vals FROM docs WHERE key IS NOT NULL GROUP BY id, key),
per_doc AS (
  SELECT id, to_json(map_from_entries(list((key, vals) ORDER BY key))) AS features
  FROM per_key GROUP BY id)
SELECT (SELECT document_target FROM job_targets WHERE job_name = 'org_index') AS target, t.id,
       json_object('id', t.id, 'type', t.type, 'features', coalesce(p.features, '{}'::JSON))::VARCHAR AS doc
FROM (SELECT DISTINCT id, type FROM docs) t LEFT JOIN per_doc p ON p.id = t.id
