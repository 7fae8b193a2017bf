-- Reference result of the award badges job, by brute force.
WITH stats AS (SELECT u.id AS user_id, u.is_mentor,
   (SELECT count(*) FROM enrollments e WHERE e.user_id = u.id AND e.status = 'completed') AS completed,
   coalesce((SELECT sum(points) FROM points_log p WHERE p.user_id = u.id), 0) AS points FROM app_users u),
met AS (SELECT user_id, 'first_pr_merged' AS t FROM stats WHERE completed >= 1
  UNION ALL SELECT user_id, '5_prs_merged' FROM stats WHERE completed >= 5
  UNION ALL SELECT user_id, '10_prs_merged' FROM stats WHERE completed >= 10
  UNION ALL SELECT user_id, 'mentor_promoted' FROM stats WHERE points >= 500 AND completed >= 10)
SELECT m.user_id, b.id AS badge_id, b.trigger_condition FROM met m JOIN badges b ON b.trigger_condition = m.t
WHERE NOT EXISTS (SELECT 1 FROM user_badges ub WHERE ub.user_id = m.user_id AND ub.badge_id = b.id)
