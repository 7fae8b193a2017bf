-- Reference result of the days open job, by brute force.
WITH ev AS (SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM archive_events ORDER BY event_id)
SELECT event_id, json_extract_string(payload, '$.issue.created_at') AS issue_created_at, created_at AS closed_at,
       CAST(trunc((epoch_us(created_at) - epoch_us(TRY_CAST(json_extract_string(payload, '$.issue.created_at') AS TIMESTAMPTZ))) / 86400000000.0) AS BIGINT) AS days_open
FROM ev WHERE type = 'IssuesEvent' AND json_valid(payload) AND json_extract_string(payload, '$.action') = 'closed'
