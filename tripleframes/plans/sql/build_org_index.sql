WITH {solutions:org_index}
SELECT id, type, key, pos, value FROM docs
