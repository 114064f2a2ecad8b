WITH {solutions:people_index}
SELECT id, type, key, pos, value FROM docs
