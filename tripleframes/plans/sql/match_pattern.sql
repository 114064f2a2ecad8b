WITH g AS (SELECT DISTINCT subject, predicate, object FROM entity_graph)
SELECT a.subject AS c, b.object.value AS f, c.object.value AS n
FROM g a
JOIN g b ON b.subject = a.subject AND b.predicate = 'http://kb.example.org/prop/direct/P112'
JOIN g c ON c.subject = b.object.value
            AND (CASE WHEN c.subject LIKE '\_:%' ESCAPE '\' THEN 'bnode' ELSE 'uri' END) = b.object.kind
            AND b.object.datatype IS NULL AND b.object.lang IS NULL
            AND c.predicate = 'http://kb.example.org/prop/direct/P27'
WHERE a.predicate = 'http://kb.example.org/prop/direct/P31'
  AND a.object.kind = 'uri' AND a.object.value = 'http://kb.example.org/entity/Q100'
  AND c.object IS NOT NULL
