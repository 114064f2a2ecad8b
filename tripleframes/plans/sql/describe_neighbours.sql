WITH {solutions:org_index}
SELECT e.root, e.p_root, g.subject, g.predicate, g.object.kind AS kind, g.object.value AS value,
       g.object.datatype AS datatype, g.object.lang AS lang
FROM edges e JOIN sq q ON q.source_rank = e.source_rank
JOIN g ON g.tbl = q.graph_table AND g.subject = e.node
WHERE e.source_rank = 1
