-- Reference result of the json scalar job, by brute force.
SELECT event_id, CASE WHEN json_valid(payload) AND json_type(payload, '$.action') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.action') END AS action, CASE WHEN json_valid(payload) AND json_type(payload, '$.issue.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.issue.id') END AS issue_id,
       CASE WHEN json_valid(payload) AND json_type(payload, '$.issue.title') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.issue.title') END AS issue_title, CASE WHEN json_valid(payload) AND json_type(payload, '$.issue.comments') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.issue.comments') END AS issue_comments,
       CASE WHEN json_valid(payload) AND json_type(payload, '$.issue.state_reason') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.issue.state_reason') END AS state_reason, CASE WHEN json_valid(payload) AND json_type(payload, '$.sender.login') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.sender.login') END AS sender_login,
       CASE WHEN json_valid(payload) AND json_type(payload, '$.pull_request.merged') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.pull_request.merged') END AS pr_merged
FROM (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM archive_events)
