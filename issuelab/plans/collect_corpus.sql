-- Reference result of the collect corpus job, by brute force.
WITH capids AS (SELECT fetch_id, page_kind, query, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query, date_window ORDER BY created_at DESC, fetch_id) AS rank FROM api_issues WHERE page_kind = 'search'
  UNION ALL
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY page, position, fetch_id) AS rank FROM api_issues WHERE page_kind = 'repo')
WHERE (page_kind = 'search' AND rank <= 1000) OR (page_kind = 'repo' AND rank <= 800)),
capped AS (SELECT a.* FROM api_issues a JOIN capids c USING (fetch_id) WHERE a.pull_request IS NULL),
tagmap AS (SELECT * FROM (VALUES
  ('good first issue', 0), ('good-first-issue', 0), ('beginner', 0), ('easy', 0), ('first timers only', 0),
  ('first-timers-only', 0), ('low-hanging-fruit', 0), ('newbie', 0), ('trivial', 0),
  ('help wanted', 1), ('help-wanted', 1), ('moderate', 1), ('intermediate', 1), ('difficulty: medium', 1),
  ('status: help wanted', 1), ('community help wanted', 1),
  ('hard', 2), ('difficulty: hard', 2), ('difficulty: high', 2), ('advanced', 2), ('complex', 2), ('expert', 2)) t(tag, prio)),
rows AS (SELECT * FROM capped WHERE page_kind = 'search' AND pull_request IS NULL AND coalesce(html_url, '') <> ''
  AND created_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
lp AS (SELECT r.html_url AS url, min(m.prio) AS prio FROM rows r, unnest(r.labels) AS u(l) JOIN tagmap m ON m.tag = lower(l.name) GROUP BY 1),
lbt AS (SELECT r.html_url AS url, r.fetch_id, ['beginner', 'intermediate', 'advanced'][lp.prio + 1] AS difficulty FROM lp JOIN rows r ON r.html_url = lp.url),
lbr AS (SELECT fetch_id, html_url AS url, query AS repo_name, 'advanced' AS difficulty FROM capped
  WHERE page_kind = 'repo' AND pull_request IS NULL AND coalesce(html_url, '') <> ''
    AND NOT coalesce(list_bool_or(list_transform(labels, lambda l: lower(l.name) IN ('good first issue', 'good-first-issue', 'help wanted', 'help-wanted'))), false)),
gated AS (SELECT * FROM capped WHERE length(regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 1 AND length(regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 100),
flat AS (SELECT fetch_id, regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title, regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body,
  coalesce(array_to_string(list_transform(labels, lambda l: l.name), ','), '') AS labels,
  CASE WHEN page_kind = 'repo' THEN query ELSE CASE WHEN regexp_replace(coalesce(repository_url, ''), '/+$', '') = '' THEN '' ELSE array_to_string(list_slice(string_split(regexp_replace(repository_url, '/+$', ''), '/'), -2, -1), '/') END END AS repo_name,
  number AS issue_number, coalesce(html_url, '') AS url FROM gated),
lab AS (SELECT fetch_id, difficulty, 'tags' AS source, 1 AS priority FROM lbt
        UNION ALL SELECT fetch_id, difficulty, 'repo', 2 FROM lbr),
new AS (SELECT f.title, f.body, f.labels, f.repo_name, f.issue_number, l.difficulty AS difficulty_label, f.url, l.source,
               l.priority, g.fetched_at, g.page, g.position, f.fetch_id AS seq
        FROM flat f JOIN lab l USING (fetch_id) JOIN gated g USING (fetch_id)
        WHERE regexp_replace(f.url, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
          AND regexp_replace(f.url, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN (SELECT regexp_replace(url, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM tagged_corpus WHERE url IS NOT NULL AND regexp_replace(url, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '')),
old AS (SELECT title, body, labels, repo_name, issue_number, difficulty_label, url, 'existing' AS source, 0 AS priority,
               CAST(NULL AS TIMESTAMPTZ) AS fetched_at, CAST(NULL AS INTEGER) AS page, CAST(NULL AS INTEGER) AS position,
               line_no AS seq FROM tagged_corpus),
allr AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY priority, fetched_at NULLS FIRST, page NULLS FIRST,
                                      position NULLS FIRST, seq) AS rn
         FROM (SELECT * FROM old UNION ALL SELECT * FROM new))
SELECT title, body, labels, repo_name, issue_number, difficulty_label, url, source FROM allr WHERE rn = 1
