SELECT DISTINCT a.subject AS root, a.object.value AS target
FROM alt_graph a,
     (SELECT DISTINCT subject_regex FROM source_queries
      WHERE job_name = 'org_index' AND source_rank = 2) q
WHERE a.predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND a.object.kind = 'uri'
  AND (q.subject_regex IS NULL OR regexp_matches(a.object.value, q.subject_regex))
