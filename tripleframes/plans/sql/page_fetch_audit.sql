WITH c AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'failed'
                 WHEN body IS NULL OR NOT json_valid(body)
                      OR coalesce(json_type(body, '$.results.bindings'), '') <> 'ARRAY' THEN 'broken'
                 ELSE 'usable' END AS status
  FROM result_pages),
ch AS (
  SELECT job_name, source_rank, page, arg_min(fetch_id, (-epoch_us(fetched_at), fetch_id)) AS chosen_fetch_id
  FROM c WHERE status = 'usable' GROUP BY 1, 2, 3),
cnt AS (
  SELECT job_name, source_rank, page, CAST(count(*) AS INTEGER) AS fetches,
         CAST(count(*) FILTER (WHERE status = 'failed') AS INTEGER) AS failed,
         CAST(count(*) FILTER (WHERE status = 'broken') AS INTEGER) AS broken,
         CAST(count(*) FILTER (WHERE status = 'usable') AS INTEGER) AS usable
  FROM c GROUP BY 1, 2, 3)
SELECT cnt.*, ch.chosen_fetch_id,
       CAST(json_array_length(json_extract(c.body, '$.results.bindings')) AS INTEGER) AS bindings
FROM cnt LEFT JOIN ch USING (job_name, source_rank, page)
LEFT JOIN c ON c.fetch_id = ch.chosen_fetch_id
