-- Reference result of the code block count job, by brute force.
WITH ev AS (SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM archive_events ORDER BY event_id), f AS (SELECT event_id, CAST((length(coalesce(CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.issue.body') END, '')) - length(replace(coalesce(CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.issue.body') END, ''), '```', ''))) // 3 AS INTEGER) AS fences FROM ev WHERE type = 'IssuesEvent')
SELECT event_id, fences, CAST(fences // 2 AS INTEGER) AS closed_form, CAST((fences + 1) // 2 AS INTEGER) AS split_form FROM f
