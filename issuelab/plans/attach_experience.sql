-- Reference result of the attach experience job, by brute force.
WITH ev AS (SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM archive_events ORDER BY event_id),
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
)
SELECT c.event_id, c.resolver, CAST(coalesce(x.prior_merged_prs, 0) AS BIGINT) AS resolver_prior_prs,
       CASE WHEN coalesce(x.prior_merged_prs, 0) <= 3 THEN 'beginner' WHEN coalesce(x.prior_merged_prs, 0) <= 20 THEN 'intermediate' ELSE 'advanced' END AS difficulty
FROM closed c LEFT JOIN exp x ON x.contributor = c.resolver
