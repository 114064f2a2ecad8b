WITH {solutions:org_index}
SELECT mt.subject, mt.predicate, mt.object.kind AS kind, mt.object.value AS value,
       mt.object.datatype AS datatype, mt.object.lang AS lang
FROM mt WHERE mt.source_rank = 0
