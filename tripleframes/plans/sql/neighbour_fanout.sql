WITH {solutions:org_index},
fan AS (SELECT node, count(*) AS edges FROM (SELECT DISTINCT root, p_root, node FROM edges
        WHERE source_rank = 1) GROUP BY node),
own AS (SELECT subject AS node, count(*) AS triples FROM g WHERE tbl = 'entity_graph' GROUP BY subject)
SELECT f.node, f.edges, coalesce(o.triples, 0) AS triples, f.edges * coalesce(o.triples, 0) AS solutions
FROM fan f LEFT JOIN own o ON o.node = f.node
