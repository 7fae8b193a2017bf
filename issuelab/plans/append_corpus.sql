-- Reference result of the append corpus job, by brute force.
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
lbt AS (SELECT lp.url, fr.fetch_id, ['beginner', 'intermediate', 'advanced'][lp.prio + 1] AS difficulty FROM lp JOIN fr ON fr.url = lp.url AND fr.rn = 1), lbr AS (SELECT fetch_id, html_url AS url, query AS repo_name, 'advanced' AS difficulty FROM api_issues
  WHERE page_kind = 'repo' AND pull_request IS NULL AND coalesce(html_url, '') <> ''
    AND NOT coalesce(list_bool_or(list_transform(labels, lambda l: lower(l.name) IN ('good first issue', 'good-first-issue', 'help wanted', 'help-wanted'))), false)), flat AS (SELECT fetch_id, regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title, regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body,
  coalesce(array_to_string(list_transform(labels, lambda l: l.name), ','), '') AS labels,
  CASE WHEN page_kind = 'repo' THEN query ELSE CASE WHEN regexp_replace(coalesce(repository_url, ''), '/+$', '') = '' THEN '' ELSE array_to_string(list_slice(string_split(regexp_replace(repository_url, '/+$', ''), '/'), -2, -1), '/') END END AS repo_name,
  number AS issue_number, coalesce(html_url, '') AS url FROM api_issues)
SELECT 0 AS priority, line_no AS seq, title, body, labels, repo_name, issue_number, difficulty_label, url FROM tagged_corpus
UNION ALL SELECT 1, f.fetch_id, f.title, f.body, f.labels, f.repo_name, f.issue_number, t.difficulty, f.url FROM flat f JOIN lbt t ON t.fetch_id = f.fetch_id
UNION ALL SELECT 2, f.fetch_id, f.title, f.body, f.labels, f.repo_name, f.issue_number, r.difficulty, f.url FROM flat f JOIN lbr r ON r.fetch_id = f.fetch_id
