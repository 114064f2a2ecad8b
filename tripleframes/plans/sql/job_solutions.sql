-- Cleaned solutions of one job ({job}), one row per solution, as CTEs.
-- Every configured source reads its graph table (as a set of triples),
-- applies its pattern, keeps its first whole pages of raw solutions, and
-- drops unbound, blank-node, sentinel and excluded-predicate solutions.
sq AS (
  SELECT DISTINCT job_name, source_rank, role, graph_table, query_kind, class_iri,
         row_limit, page_size, exclude_patterns, subject_regex
  FROM source_queries WHERE job_name = '{job}'{ranks}),
g AS (
  SELECT DISTINCT 'entity_graph' AS tbl, subject, predicate, object FROM entity_graph
  UNION ALL
  SELECT DISTINCT 'alt_graph' AS tbl, subject, predicate, object FROM alt_graph),
mem AS (
  SELECT DISTINCT q.source_rank, g.subject
  FROM sq q JOIN g ON g.tbl = q.graph_table
  WHERE g.predicate = CASE WHEN q.query_kind IN ('members', 'neighbours')
                           THEN 'http://kb.example.org/prop/direct/P31'
                           ELSE 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' END
    AND g.object.kind = 'uri' AND g.object.value = q.class_iri),
mt AS (
  SELECT m.source_rank, g.subject, g.predicate, g.object
  FROM mem m JOIN sq q ON q.source_rank = m.source_rank
  JOIN g ON g.tbl = q.graph_table AND g.subject = m.subject),
edges AS (
  SELECT source_rank, subject AS root, predicate AS p_root, object.value AS node
  FROM mt WHERE object.kind IN ('uri', 'bnode')),
links AS (
  SELECT DISTINCT q.source_rank, g.subject AS root, g.object.value AS target
  FROM sq q JOIN g ON g.tbl = q.graph_table
  WHERE g.predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND g.object.kind = 'uri'
    AND (q.subject_regex IS NULL OR regexp_matches(g.object.value, q.subject_regex))),
raw AS (
  SELECT q.source_rank, mt.subject, mt.predicate, mt.object
  FROM mt JOIN sq q ON q.source_rank = mt.source_rank WHERE q.query_kind = 'members'
  UNION ALL
  SELECT q.source_rank, g.subject, g.predicate, g.object
  FROM edges e JOIN sq q ON q.source_rank = e.source_rank
  JOIN g ON g.tbl = q.graph_table AND g.subject = e.node WHERE q.query_kind = 'neighbours'
  UNION ALL
  SELECT q.source_rank, l.target, mt.predicate, mt.object
  FROM mt JOIN sq q ON q.source_rank = mt.source_rank
  JOIN links l ON l.source_rank = mt.source_rank AND l.root = mt.subject
  WHERE q.query_kind = 'sameas'
  UNION ALL
  SELECT q.source_rank, l.target, g.predicate, g.object
  FROM edges e JOIN sq q ON q.source_rank = e.source_rank
  JOIN links l ON l.source_rank = e.source_rank AND l.root = e.node
  JOIN g ON g.tbl = q.graph_table AND g.subject = e.node
  WHERE q.query_kind = 'neighbour_sameas'),
capped AS (
  SELECT r.*, row_number() OVER (
      PARTITION BY r.source_rank
      ORDER BY r.subject NULLS FIRST, r.predicate NULLS FIRST, r.object.kind NULLS FIRST,
               r.object.value NULLS FIRST, r.object.datatype NULLS FIRST, r.object.lang NULLS FIRST) AS rn,
    CASE WHEN q.row_limit IS NULL THEN NULL
         WHEN q.page_size IS NULL THEN q.row_limit
         ELSE CAST(ceil(q.row_limit / q.page_size) * q.page_size AS BIGINT) END AS cap
  FROM raw r JOIN sq q ON q.source_rank = r.source_rank),
base AS (
  SELECT c.source_rank, q.role, c.subject, c.predicate, c.object,
         c.object.kind AS kind, c.object.value AS value,
         c.object.datatype AS datatype, c.object.lang AS lang
  FROM capped c JOIN sq q ON q.source_rank = c.source_rank
  WHERE (c.cap IS NULL OR c.rn <= c.cap)
    AND c.object IS NOT NULL
    AND coalesce(c.object.kind, '') <> 'bnode'
    AND NOT coalesce(c.object.kind = 'literal' AND upper(c.object.value) = '+0000-00-00T00:00:00Z', false)
    AND NOT coalesce(list_bool_or(list_transform(q.exclude_patterns,
                     lambda p: contains(lower(c.predicate), lower(p)))), false))
