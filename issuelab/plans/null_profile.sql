-- Reference result of the null profile job, by brute force.
WITH ev AS (SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM archive_events WHERE day BETWEEN DATE '2010-01-01' AND DATE '2019-12-31' ORDER BY event_id),
closed AS (
    SELECT event_id, json_extract_string(payload, '$.issue.id') AS github_issue_id, json_extract_string(payload, '$.issue.title') AS title,
           json_extract_string(payload, '$.issue.body') AS description, json_extract_string(payload, '$.issue.user.login') AS issue_author,
           json_extract_string(payload, '$.sender.login') AS resolver, repo.name AS repo_full_name, json_extract_string(payload, '$.issue.comments') AS comment_count,
           json_extract_string(payload, '$.issue.created_at') AS issue_created_at, created_at AS closed_at,
           CAST(trunc((epoch_us(created_at) - epoch_us(TRY_CAST(json_extract_string(payload, '$.issue.created_at') AS TIMESTAMPTZ))) / 86400000000.0) AS BIGINT) AS days_open
    FROM ev
    WHERE type = 'IssuesEvent' AND json_valid(payload)
      AND created_at >= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
      AND json_extract_string(payload, '$.action') = 'closed' AND json_extract_string(payload, '$.issue.state_reason') = 'completed'
      AND json_extract_string(payload, '$.issue.title') IS NOT NULL AND json_extract_string(payload, '$.issue.body') IS NOT NULL
),
prs AS (
    SELECT event_id, actor.login AS contributor, repo.name AS repo_full_name, created_at AS merged_at
    FROM ev
    WHERE type = 'PullRequestEvent' AND json_valid(payload)
      AND created_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
      AND json_extract_string(payload, '$.action') = 'closed' AND json_extract_string(payload, '$.pull_request.merged') = 'true'
),
exp AS (
    SELECT contributor, count(*) AS prior_merged_prs, min(merged_at) AS first_pr_at, max(merged_at) AS last_pr_at
    FROM prs GROUP BY contributor
),
lab AS (
    SELECT c.github_issue_id, c.title, c.description, c.repo_full_name, c.resolver,
           CAST(coalesce(x.prior_merged_prs, 0) AS BIGINT) AS resolver_prior_prs,
           CASE WHEN coalesce(x.prior_merged_prs, 0) <= 3 THEN 'beginner' WHEN coalesce(x.prior_merged_prs, 0) <= 20 THEN 'intermediate' ELSE 'advanced' END AS difficulty,
           CAST(length(c.title) AS INTEGER) AS title_length, CAST(length(c.description) AS INTEGER) AS description_length,
           CAST(ceil((length(c.description) - length(replace(c.description, '```', ''))) / 3 / 2) AS INTEGER) AS code_block_count,
           TRY_CAST(c.comment_count AS BIGINT) AS comment_count, c.days_open, c.issue_created_at, c.closed_at
    FROM closed c LEFT JOIN exp x ON x.contributor = c.resolver
    WHERE length(c.title) > 10 AND length(c.description) > 20
)
SELECT column_name, null_count FROM (
SELECT 'github_issue_id' AS column_name, CAST(count(*) - count(github_issue_id) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'title' AS column_name, CAST(count(*) - count(title) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'description' AS column_name, CAST(count(*) - count(description) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'repo_full_name' AS column_name, CAST(count(*) - count(repo_full_name) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'resolver' AS column_name, CAST(count(*) - count(resolver) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'resolver_prior_prs' AS column_name, CAST(count(*) - count(resolver_prior_prs) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'difficulty' AS column_name, CAST(count(*) - count(difficulty) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'title_length' AS column_name, CAST(count(*) - count(title_length) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'description_length' AS column_name, CAST(count(*) - count(description_length) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'code_block_count' AS column_name, CAST(count(*) - count(code_block_count) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'comment_count' AS column_name, CAST(count(*) - count(comment_count) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'days_open' AS column_name, CAST(count(*) - count(days_open) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'issue_created_at' AS column_name, CAST(count(*) - count(issue_created_at) AS BIGINT) AS null_count FROM lab
UNION ALL SELECT 'closed_at' AS column_name, CAST(count(*) - count(closed_at) AS BIGINT) AS null_count FROM lab
)
