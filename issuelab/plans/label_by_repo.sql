-- Reference result of the label by repo job, by brute force.
WITH lbr AS (SELECT fetch_id, html_url AS url, query AS repo_name, 'advanced' AS difficulty FROM api_issues
  WHERE page_kind = 'repo' AND pull_request IS NULL AND coalesce(html_url, '') <> ''
    AND NOT coalesce(list_bool_or(list_transform(labels, lambda l: lower(l.name) IN ('good first issue', 'good-first-issue', 'help wanted', 'help-wanted'))), false))
SELECT * FROM lbr
