WITH g AS (
  SELECT DISTINCT 'entity_graph' AS table_name, subject, predicate, object FROM entity_graph
  UNION ALL
  SELECT DISTINCT 'alt_graph', subject, predicate, object FROM alt_graph)
SELECT table_name, predicate, count(*) AS triples, count(DISTINCT subject) AS subjects,
       count(*) FILTER (WHERE object.kind = 'uri') AS iri_objects,
       count(*) FILTER (WHERE object.kind = 'literal') AS literal_objects,
       count(*) FILTER (WHERE object.kind = 'bnode') AS blank_objects
FROM g WHERE object IS NOT NULL GROUP BY 1, 2
