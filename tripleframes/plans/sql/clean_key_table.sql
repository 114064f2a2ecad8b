SELECT predicate,
       translate(coalesce(nullif(split_part(predicate, '://', 2), ''), predicate), './', '_:') AS key
FROM (SELECT predicate FROM entity_graph UNION SELECT predicate FROM alt_graph)
