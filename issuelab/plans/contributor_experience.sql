-- Reference result of the contributor experience job, by brute force.
WITH ev AS (SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM archive_events ORDER BY event_id),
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
SELECT * FROM exp
