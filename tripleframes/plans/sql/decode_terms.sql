WITH ok AS (
  SELECT fetch_id, body FROM result_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.results.bindings') = 'ARRAY'),
b AS (
  SELECT fetch_id, generate_subscripts(json_extract(body, '$.results.bindings[*]'), 1) - 1 AS pos,
         unnest(json_extract(body, '$.results.bindings[*]')) AS binding FROM ok),
v AS (
  SELECT fetch_id, pos, unnest(map_entries(CAST(binding AS MAP(VARCHAR, JSON)))) AS e FROM b),
t AS (
  SELECT fetch_id, pos, e.key AS variable,
         json_extract_string(e.value, '$.type') AS ty,
         json_extract_string(e.value, '$.value') AS val,
         json_extract_string(e.value, '$.datatype') AS dt,
         json_extract_string(e.value, '$."xml:lang"') AS lg
  FROM v)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, variable,
       CASE WHEN ty = 'uri' THEN 'uri' WHEN ty = 'bnode' THEN 'bnode' ELSE 'literal' END AS kind,
       CASE WHEN ty = 'bnode' THEN '_:' || val ELSE val END AS value,
       CASE WHEN ty IN ('literal', 'typed-literal') THEN coalesce(dt,
            CASE WHEN lg IS NOT NULL THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
                 ELSE 'http://www.w3.org/2001/XMLSchema#string' END) END AS datatype,
       CASE WHEN ty IN ('literal', 'typed-literal') THEN lg END AS lang
FROM t WHERE ty IN ('uri', 'bnode', 'literal', 'typed-literal')
