WITH {solutions:org_index}
SELECT id, key, pos, value FROM feats
