SELECT subject, predicate, object.kind AS kind, object.value AS value,
       object.datatype AS datatype, object.lang AS lang, harvested_at
FROM entity_graph WHERE coalesce(object.kind, '') <> 'bnode'
