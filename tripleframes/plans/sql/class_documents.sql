WITH {solutions:org_index:0}
SELECT id, type, key, pos, value FROM docs
