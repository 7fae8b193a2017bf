-- Reference result of the admit enrollments job, by brute force.
WITH rq AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE kind = 'enroll' ORDER BY action_id),
act AS (SELECT DISTINCT user_id FROM enrollments WHERE status = 'enrolled'),
j AS (SELECT r.*, i.id IS NOT NULL AS ex, coalesce(i.state = 'open', false) AS op, a.user_id IS NOT NULL AS active
      FROM rq r LEFT JOIN app_issues i ON i.id = r.issue_id LEFT JOIN act a ON a.user_id = r.user_id),
f AS (SELECT user_id, min(seq) AS fs FROM j WHERE ex AND op AND NOT active GROUP BY 1)
SELECT j.action_id, j.user_id, j.issue_id,
  CASE WHEN active THEN 'already_active' WHEN j.seq > f.fs THEN 'already_active' WHEN NOT ex THEN 'issue_missing'
       WHEN NOT op THEN 'issue_not_open' ELSE 'admitted' END AS outcome
FROM j LEFT JOIN f ON f.user_id = j.user_id
