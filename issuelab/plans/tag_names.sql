-- Reference result of the tag names job, by brute force.
SELECT fetch_id, coalesce(array_to_string(list_transform(labels, lambda l: l.name), ','), '') AS labels_text,
  coalesce(list_bool_or(list_transform(labels, lambda l: l.name = 'good first issue')), false) AS has_good_first_issue,
  coalesce(list_bool_or(list_transform(labels, lambda l: lower(l.name) IN ('good first issue', 'good-first-issue', 'help wanted', 'help-wanted'))), false) AS has_newcomer_tag
FROM api_issues
