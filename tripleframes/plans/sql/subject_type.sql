WITH {solutions:org_index}
SELECT subject, type FROM types
