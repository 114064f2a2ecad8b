WITH latest AS (
  SELECT graph_table, subject, predicate, object, arg_max(op, change_id) AS op FROM graph_changes
  WHERE op IN ('add', 'remove') GROUP BY ALL),
entity_graph AS (
  (SELECT subject, predicate, object FROM main.entity_graph
   EXCEPT SELECT subject, predicate, object FROM latest WHERE graph_table = 'entity_graph')
  UNION SELECT subject, predicate, object FROM latest WHERE graph_table = 'entity_graph' AND op = 'add'),
alt_graph AS (
  (SELECT subject, predicate, object FROM main.alt_graph
   EXCEPT SELECT subject, predicate, object FROM latest WHERE graph_table = 'alt_graph')
  UNION SELECT subject, predicate, object FROM latest WHERE graph_table = 'alt_graph' AND op = 'add'),
{solutions:org_index}
SELECT id, type, key, pos, value FROM docs
