WITH pc AS ({include:pattern_count}),
conf AS (
  SELECT DISTINCT q.job_name, q.source_rank, q.row_limit, q.page_size,
         coalesce(q.row_limit, pc.solutions) AS n
  FROM source_queries q JOIN pc ON pc.job_name = q.job_name AND pc.source_rank = q.source_rank),
pages AS (
  SELECT *, CASE WHEN n <= 0 THEN 0 WHEN page_size IS NULL THEN 1
                 ELSE CAST(ceil(n / page_size) AS BIGINT) END AS n_pages FROM conf)
SELECT job_name, source_rank, CAST(k AS INTEGER) AS page,
       CAST(k * coalesce(page_size, 0) AS BIGINT) AS page_offset,
       CAST(coalesce(page_size, n) AS BIGINT) AS page_limit,
       row_limit IS NULL AS count_needed
FROM pages, range(n_pages) t(k)
