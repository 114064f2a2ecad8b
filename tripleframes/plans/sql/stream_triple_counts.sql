SELECT CAST(harvested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS triples,
       count(DISTINCT subject) AS subjects
FROM entity_graph GROUP BY 1
