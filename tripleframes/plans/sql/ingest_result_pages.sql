WITH c AS (
  SELECT *, http_status = 200 AND json_valid(body)
            AND coalesce(json_type(body, '$.results.bindings'), '') = 'ARRAY' AS usable
  FROM result_pages),
ch AS (
  SELECT arg_min(fetch_id, (-epoch_us(fetched_at), fetch_id)) AS fetch_id
  FROM c WHERE usable GROUP BY job_name, source_rank, page),
d AS (SELECT * FROM c WHERE fetch_id IN (SELECT fetch_id FROM ch)),
b AS (
  SELECT job_name, source_rank, page,
         generate_subscripts(json_extract(body, '$.results.bindings[*]'), 1) - 1 AS pos,
         unnest(json_extract(body, '$.results.bindings[*]')) AS binding FROM d),
t AS (
  SELECT job_name, source_rank, page, pos,
         json_extract_string(binding, '$.subject.type') AS sty, json_extract_string(binding, '$.subject.value') AS sv,
         json_extract_string(binding, '$.predicate.type') AS pty, json_extract_string(binding, '$.predicate.value') AS pv,
         json_extract_string(binding, '$.object.type') AS ty, json_extract_string(binding, '$.object.value') AS val,
         json_extract_string(binding, '$.object.datatype') AS dt, json_extract_string(binding, '$.object."xml:lang"') AS lg
  FROM b)
SELECT job_name, source_rank, page, CAST(pos AS INTEGER) AS pos,
       CASE WHEN sty = 'bnode' THEN '_:' || sv ELSE sv END AS subject,
       CASE WHEN pty = 'bnode' THEN '_:' || pv ELSE pv END AS predicate,
       CASE WHEN ty = 'uri' THEN 'uri' WHEN ty = 'bnode' THEN 'bnode' ELSE 'literal' END AS kind,
       CASE WHEN ty = 'bnode' THEN '_:' || val ELSE val END AS value,
       CASE WHEN ty IN ('literal', 'typed-literal') THEN coalesce(dt,
            CASE WHEN lg IS NOT NULL THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
                 ELSE 'http://www.w3.org/2001/XMLSchema#string' END) END AS datatype,
       CASE WHEN ty IN ('literal', 'typed-literal') THEN lg END AS lang
FROM t
WHERE sty IN ('uri', 'bnode', 'literal', 'typed-literal') AND pty IN ('uri', 'bnode', 'literal', 'typed-literal')
  AND ty IN ('uri', 'bnode', 'literal', 'typed-literal')
