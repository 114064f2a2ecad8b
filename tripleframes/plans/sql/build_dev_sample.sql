WITH {solutions:dev_sample}
SELECT id, type, key, pos, value FROM docs
