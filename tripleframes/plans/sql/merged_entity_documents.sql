WITH clusters AS ({include:sameas_clusters}),
ids AS (
  SELECT node, first_value(node) OVER (
      PARTITION BY cluster ORDER BY node NOT IN (SELECT subject FROM entity_graph), node) AS id
  FROM clusters),
both_graphs AS (
  SELECT DISTINCT 0 AS source_rank, subject, predicate, object FROM entity_graph
  UNION ALL SELECT DISTINCT 2, subject, predicate, object FROM alt_graph),
sol AS (
  SELECT g.source_rank, coalesce(i.id, g.subject) AS subject, g.predicate,
         g.object.kind AS kind, g.object.value AS value, g.object.datatype AS datatype, g.object.lang AS lang
  FROM both_graphs g LEFT JOIN ids i ON i.node = g.subject
  JOIN (SELECT DISTINCT source_rank, exclude_patterns FROM source_queries WHERE job_name = 'org_index') q
    ON q.source_rank = g.source_rank
  WHERE g.object IS NOT NULL AND coalesce(g.object.kind, '') <> 'bnode'
    AND NOT coalesce(g.object.kind = 'literal' AND upper(g.object.value) = '+0000-00-00T00:00:00Z', false)
    AND NOT coalesce(list_bool_or(list_transform(q.exclude_patterns,
                     lambda p: contains(lower(g.predicate), lower(p)))), false)),
{documents:org_index}
SELECT id, type, key, pos, value FROM docs
