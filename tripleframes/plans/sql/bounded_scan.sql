WITH {solutions:dev_sample}
SELECT subject, predicate, object.kind AS kind, object.value AS value,
       object.datatype AS datatype, object.lang AS lang
FROM capped WHERE source_rank = 0 AND (cap IS NULL OR rn <= cap)
