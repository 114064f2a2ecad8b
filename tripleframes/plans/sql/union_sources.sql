WITH {solutions:org_index}
SELECT source_rank, subject, predicate, kind, value, datatype, lang
FROM sol WHERE role = 'entity'
