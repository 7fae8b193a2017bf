-- Reference result of the user profiles job, by brute force.
SELECT u.id AS user_id, u.github_username, u.skill_level, u.primary_language, u.points_total, u.is_mentor,
  (SELECT count(*) FROM enrollments e WHERE e.user_id = u.id AND e.status = 'completed') AS completed_contributions,
  (SELECT count(*) FROM enrollments e WHERE e.user_id = u.id AND e.status = 'enrolled') AS active_enrollments,
  (SELECT count(*) FROM user_badges b WHERE b.user_id = u.id) AS badges_earned FROM app_users u
