-- Reference result of contributor retention, by brute force.
WITH prs AS (
    SELECT DISTINCT event_id, actor.login AS contributor, created_at AS merged_at
    FROM (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM archive_events)
    WHERE type = 'PullRequestEvent' AND actor.login IS NOT NULL
      AND json_extract_string(payload, '$.action') = 'closed' AND json_extract_string(payload, '$.pull_request.merged') = 'true'
),
months AS (SELECT DISTINCT contributor, CAST(date_trunc('month', merged_at) AS DATE) AS month FROM prs),
cohorts AS (SELECT contributor, min(month) AS cohort_month FROM months GROUP BY contributor),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, count(*) AS contributors, cohort_size,
    count(*) / cohort_size AS share
FROM months JOIN cohorts USING (contributor) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
