-- Reference result of the contributor milestones, by sorted lists of merge times.
WITH prs AS (
    SELECT DISTINCT event_id, actor.login AS contributor, created_at AS merged_at
    FROM (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM archive_events)
    WHERE type = 'PullRequestEvent' AND actor.login IS NOT NULL
      AND json_extract_string(payload, '$.action') = 'closed' AND json_extract_string(payload, '$.pull_request.merged') = 'true'
),
lists AS (SELECT contributor, count(*) AS merged_prs, list(merged_at ORDER BY merged_at) AS times FROM prs GROUP BY contributor)
SELECT contributor, merged_prs, times[1] AS first_merged_at, times[4] AS intermediate_at, times[21] AS advanced_at,
    CAST(floor((epoch_us(times[4]) - epoch_us(times[1])) / 864e8) AS BIGINT) AS days_to_intermediate,
    CAST(floor((epoch_us(times[21]) - epoch_us(times[1])) / 864e8) AS BIGINT) AS days_to_advanced
FROM lists
