WITH
sq AS (SELECT DISTINCT job_name, source_rank, graph_table, query_kind, class_iri, subject_regex
       FROM source_queries),
g AS (
  SELECT DISTINCT 'entity_graph' AS tbl, subject, predicate, object FROM entity_graph
  UNION ALL
  SELECT DISTINCT 'alt_graph' AS tbl, subject, predicate, object FROM alt_graph),
mem AS (
  SELECT DISTINCT q.job_name, q.source_rank, g.subject
  FROM sq q JOIN g ON g.tbl = q.graph_table
  WHERE g.predicate = CASE WHEN q.query_kind IN ('members', 'neighbours')
                           THEN 'http://kb.example.org/prop/direct/P31'
                           ELSE 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' END
    AND g.object.kind = 'uri' AND g.object.value = q.class_iri),
mt AS (
  SELECT m.job_name, m.source_rank, g.subject, g.predicate, g.object
  FROM mem m JOIN sq q ON q.job_name = m.job_name AND q.source_rank = m.source_rank
  JOIN g ON g.tbl = q.graph_table AND g.subject = m.subject),
edges AS (SELECT job_name, source_rank, subject AS root, object.value AS node FROM mt
          WHERE object.kind IN ('uri', 'bnode')),
links AS (
  SELECT DISTINCT q.job_name, q.source_rank, g.subject AS root, g.object.value AS target
  FROM sq q JOIN g ON g.tbl = q.graph_table
  WHERE g.predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND g.object.kind = 'uri'
    AND (q.subject_regex IS NULL OR regexp_matches(g.object.value, q.subject_regex))),
own AS (SELECT tbl, subject, count(*) AS t FROM g GROUP BY tbl, subject),
counts AS (
  SELECT q.job_name, q.source_rank, CASE q.query_kind
    WHEN 'members' THEN (SELECT count(*) FROM mt WHERE mt.job_name = q.job_name AND mt.source_rank = q.source_rank)
    WHEN 'neighbours' THEN (SELECT coalesce(sum(o.t), 0) FROM edges e JOIN own o ON o.tbl = q.graph_table AND o.subject = e.node
                            WHERE e.job_name = q.job_name AND e.source_rank = q.source_rank)
    WHEN 'sameas' THEN (SELECT count(*) FROM mt JOIN links l ON l.job_name = mt.job_name AND l.source_rank = mt.source_rank AND l.root = mt.subject
                        WHERE mt.job_name = q.job_name AND mt.source_rank = q.source_rank)
    WHEN 'neighbour_sameas' THEN (SELECT coalesce(sum(o.t), 0) FROM edges e
                        JOIN links l ON l.job_name = e.job_name AND l.source_rank = e.source_rank AND l.root = e.node
                        JOIN own o ON o.tbl = q.graph_table AND o.subject = e.node
                        WHERE e.job_name = q.job_name AND e.source_rank = q.source_rank)
  END AS solutions
  FROM sq q)
SELECT job_name, source_rank, solutions FROM counts
