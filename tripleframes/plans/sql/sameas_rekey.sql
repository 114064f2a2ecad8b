WITH {solutions:org_index}
SELECT l.root, l.target AS subject, mt.predicate, mt.object.kind AS kind, mt.object.value AS value,
       mt.object.datatype AS datatype, mt.object.lang AS lang
FROM mt JOIN links l ON l.source_rank = mt.source_rank AND l.root = mt.subject
WHERE mt.source_rank = 2
