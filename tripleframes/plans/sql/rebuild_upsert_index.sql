WITH {solutions:org_index},
n AS (SELECT DISTINCT id FROM docs),
old AS (SELECT * FROM indexed_documents WHERE doc_id NOT IN (SELECT id FROM n)),
f AS (SELECT doc_id, doc_type, unnest(features) AS f FROM old),
v AS (SELECT doc_id, doc_type, f.name AS key, generate_subscripts(f."values", 1) - 1 AS pos,
             unnest(f."values") AS value FROM f)
SELECT id, type, key, pos, value, 'new' AS origin FROM docs
UNION ALL
SELECT doc_id, doc_type, key, pos, value, 'kept' FROM v
UNION ALL
SELECT doc_id, doc_type, NULL, NULL, NULL, 'kept' FROM old
WHERE doc_id NOT IN (SELECT doc_id FROM v)
