-- Reference result of the repo from url job, by brute force.
WITH r AS (SELECT fetch_id, CASE WHEN regexp_replace(coalesce(repository_url, ''), '/+$', '') = '' THEN '' ELSE array_to_string(list_slice(string_split(regexp_replace(repository_url, '/+$', ''), '/'), -2, -1), '/') END AS repo_full FROM api_issues)
SELECT fetch_id, repo_full, CASE WHEN strpos(repo_full, '/') > 0 THEN split_part(repo_full, '/', 1) ELSE '' END AS repo_owner,
  CASE WHEN strpos(repo_full, '/') > 0 THEN substr(repo_full, strpos(repo_full, '/') + 1) ELSE '' END AS repo_name FROM r
