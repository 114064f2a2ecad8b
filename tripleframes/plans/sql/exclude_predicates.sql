SELECT e.subject, e.predicate, e.object.kind AS kind, e.object.value AS value,
       e.object.datatype AS datatype, e.object.lang AS lang, e.harvested_at
FROM entity_graph e,
     (SELECT DISTINCT exclude_patterns FROM source_queries
      WHERE job_name = 'org_index' AND source_rank = 0) q
WHERE NOT coalesce(list_bool_or(list_transform(q.exclude_patterns,
                   lambda p: contains(lower(e.predicate), lower(p)))), false)
