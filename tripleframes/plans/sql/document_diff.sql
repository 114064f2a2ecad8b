WITH {solutions:org_index},
nk AS (SELECT id, key, list(value ORDER BY pos) AS vals FROM docs WHERE key IS NOT NULL GROUP BY id, key),
nd AS (SELECT t.id, t.type, (SELECT list(struct_pack(k := key, v := vals) ORDER BY key) FROM nk WHERE nk.id = t.id) AS feats
       FROM (SELECT DISTINCT id, type FROM docs) t),
od AS (SELECT doc_id AS id, doc_type AS type,
              (SELECT list(struct_pack(k := x.name, v := x."values") ORDER BY x.name)
               FROM (SELECT unnest(features) AS x)) AS feats
       FROM indexed_documents)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.type = n.type AND coalesce(o.feats, []) = coalesce(n.feats, []) THEN 'unchanged'
            ELSE 'changed' END AS change,
       o.type AS old_type, n.type AS new_type
FROM od o FULL JOIN nd n ON o.id = n.id
