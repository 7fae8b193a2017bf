-- Reference result of the label by tags job, by brute force.
WITH tagmap AS (SELECT * FROM (VALUES
  ('good first issue', 0), ('good-first-issue', 0), ('beginner', 0), ('easy', 0), ('first timers only', 0),
  ('first-timers-only', 0), ('low-hanging-fruit', 0), ('newbie', 0), ('trivial', 0),
  ('help wanted', 1), ('help-wanted', 1), ('moderate', 1), ('intermediate', 1), ('difficulty: medium', 1),
  ('status: help wanted', 1), ('community help wanted', 1),
  ('hard', 2), ('difficulty: hard', 2), ('difficulty: high', 2), ('advanced', 2), ('complex', 2), ('expert', 2)) t(tag, prio)),
rows AS (SELECT * FROM api_issues WHERE page_kind = 'search' AND pull_request IS NULL AND coalesce(html_url, '') <> ''
  AND created_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
lp AS (SELECT r.html_url AS url, min(m.prio) AS prio FROM rows r, unnest(r.labels) AS u(l) JOIN tagmap m ON m.tag = lower(l.name) GROUP BY 1),
fr AS (SELECT html_url AS url, fetch_id, row_number() OVER (PARTITION BY html_url ORDER BY fetched_at, page, position, fetch_id) AS rn FROM rows),
lbt AS (SELECT lp.url, fr.fetch_id, ['beginner', 'intermediate', 'advanced'][lp.prio + 1] AS difficulty FROM lp JOIN fr ON fr.url = lp.url AND fr.rn = 1)
SELECT * FROM lbt
