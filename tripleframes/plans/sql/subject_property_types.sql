WITH {solutions:org_index}
SELECT subject, predicate, datatype FROM props
