SELECT object.kind AS kind, object.kind = 'uri' AS is_uri, object.kind = 'literal' AS is_literal,
       CASE WHEN object.kind = 'literal' THEN object.datatype END AS datatype, count(*) AS rows
FROM entity_graph WHERE object IS NOT NULL
GROUP BY 1, 2, 3, 4
