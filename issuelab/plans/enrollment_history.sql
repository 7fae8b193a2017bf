-- Reference result of the enrollment history job, by brute force.
SELECT e.user_id, e.id AS enrollment_id,
  CAST(row_number() OVER (PARTITION BY e.user_id ORDER BY e.enrolled_at DESC NULLS LAST, e.id DESC) AS INTEGER) AS position,
  e.status, e.issue_id, i.title AS issue_title, i.difficulty AS issue_difficulty, e.pr_url, e.enrolled_at, e.completed_at
FROM enrollments e LEFT JOIN app_issues i ON i.id = e.issue_id
