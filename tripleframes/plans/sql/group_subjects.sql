WITH {solutions:org_index}
SELECT subject, predicate, pos, kind, value, datatype, lang FROM ordered
