-- Reference result of the expire stale job, by brute force.
SELECT id, user_id, issue_id, enrolled_at, 'stale' AS status,
  printf('Your enrollment in issue #%d expired after 14 days without a merged pull request.', issue_id) AS message
FROM enrollments
WHERE status = 'enrolled' AND enrolled_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 14 DAYS
