WITH s AS (SELECT DISTINCT source_rank, class_iri, subject_regex FROM source_queries
           WHERE job_name = 'org_index' AND source_rank IN (0, 2)),
members AS (
  SELECT DISTINCT subject FROM entity_graph
  WHERE predicate = 'http://kb.example.org/prop/direct/P31' AND object.kind = 'uri'
    AND object.value = (SELECT class_iri FROM s WHERE source_rank = 0)),
unlinked AS (
  SELECT DISTINCT subject FROM alt_graph
  WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND object.kind = 'uri'
    AND object.value = (SELECT class_iri FROM s WHERE source_rank = 2)
  EXCEPT
  SELECT subject FROM alt_graph
  WHERE predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND object.kind = 'uri'
    AND regexp_matches(object.value, (SELECT subject_regex FROM s WHERE source_rank = 2))),
names AS (
  SELECT DISTINCT side, subject, list_sort(list_distinct(list_filter(
           regexp_split_to_array(lower(object.value), '[\s\p{Z}\x0b\x85]+'), lambda w: w <> ''))) AS words
  FROM (SELECT 'own' AS side, * FROM entity_graph SEMI JOIN members USING (subject)
        UNION ALL SELECT 'other', * FROM alt_graph SEMI JOIN unlinked USING (subject))
  WHERE object.kind = 'literal' AND regexp_matches(translate(coalesce(
          nullif(split_part(predicate, '://', 2), ''), predicate), './', '_:'), '(label|:name)$')),
pairs AS (
  SELECT a.subject, b.subject AS candidate, len(list_intersect(a.words, b.words)) AS shared,
         len(a.words) + len(b.words) AS total
  FROM names a JOIN names b ON a.side = 'other' AND b.side = 'own'
  WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT subject, candidate, max(shared / (total - shared)) AS score FROM pairs
GROUP BY subject, candidate HAVING max(shared / (total - shared)) >= 0.5
