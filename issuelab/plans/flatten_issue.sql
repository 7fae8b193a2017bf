-- Reference result of the flatten issue job, by brute force.
SELECT fetch_id, regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title, regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body,
  coalesce(array_to_string(list_transform(labels, lambda l: l.name), ','), '') AS labels,
  CASE WHEN page_kind = 'repo' THEN query ELSE CASE WHEN regexp_replace(coalesce(repository_url, ''), '/+$', '') = '' THEN '' ELSE array_to_string(list_slice(string_split(regexp_replace(repository_url, '/+$', ''), '/'), -2, -1), '/') END END AS repo_name,
  number AS issue_number, coalesce(html_url, '') AS url FROM api_issues
