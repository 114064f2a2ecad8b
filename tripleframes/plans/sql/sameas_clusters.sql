WITH RECURSIVE
l AS (
  SELECT subject AS a, object.value AS b FROM entity_graph
  WHERE predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND object.kind = 'uri'
  UNION
  SELECT subject, object.value FROM alt_graph
  WHERE predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND object.kind = 'uri'),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
r(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM r JOIN e ON e.a = r.reach),
c AS (SELECT node, min(reach) AS cluster FROM r GROUP BY node)
SELECT node, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM c
