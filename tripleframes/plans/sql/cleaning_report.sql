WITH {solutions:org_index},
ruled AS (
  SELECT c.source_rank,
    CASE WHEN c.object IS NULL THEN 'unbound'
         WHEN c.object.kind = 'bnode' THEN 'blank_object'
         WHEN c.object.kind = 'literal' AND upper(c.object.value) = '+0000-00-00T00:00:00Z' THEN 'sentinel'
         WHEN coalesce(list_bool_or(list_transform(q.exclude_patterns,
                  lambda p: contains(lower(c.predicate), lower(p)))), false) THEN 'excluded_predicate'
         ELSE 'kept' END AS rule
  FROM capped c JOIN sq q ON q.source_rank = c.source_rank
  WHERE c.cap IS NULL OR c.rn <= c.cap)
SELECT source_rank, rule, count(*) AS solutions FROM ruled GROUP BY 1, 2
