-- Reference result of the cap per group job, by brute force.
SELECT fetch_id, page_kind, query, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query, date_window ORDER BY created_at DESC, fetch_id) AS rank FROM api_issues WHERE page_kind = 'search'
  UNION ALL
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY page, position, fetch_id) AS rank FROM api_issues WHERE page_kind = 'repo')
WHERE (page_kind = 'search' AND rank <= 1000) OR (page_kind = 'repo' AND rank <= 800)
