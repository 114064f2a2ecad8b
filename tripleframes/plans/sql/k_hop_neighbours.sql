WITH RECURSIVE
g AS (SELECT DISTINCT subject, predicate, object FROM entity_graph),
st AS (SELECT DISTINCT subject AS src, object.value AS dst FROM g WHERE object.kind IN ('uri', 'bnode')),
cls AS (SELECT DISTINCT class_iri FROM source_queries WHERE job_name = 'org_index' AND source_rank = 0),
walk(node, hop) AS (
  SELECT DISTINCT subject, 0 FROM g
  WHERE predicate = 'http://kb.example.org/prop/direct/P31' AND object.kind = 'uri'
    AND object.value = (SELECT class_iri FROM cls)
  UNION
  SELECT st.dst, w.hop + 1 FROM walk w JOIN st ON st.src = w.node WHERE w.hop < 3)
SELECT node, CAST(min(hop) AS INTEGER) AS hop FROM walk GROUP BY node
