WITH {solutions:org_index},
n AS (SELECT DISTINCT id, type FROM docs)
SELECT id, 'new' AS origin, type FROM n
UNION ALL
SELECT doc_id, 'kept', doc_type FROM indexed_documents WHERE doc_id NOT IN (SELECT id FROM n)
