-- Reference result of the promote mentors job, by brute force.
WITH stats AS (SELECT u.id AS user_id, u.is_mentor,
   (SELECT count(*) FROM enrollments e WHERE e.user_id = u.id AND e.status = 'completed') AS completed,
   coalesce((SELECT sum(points) FROM points_log p WHERE p.user_id = u.id), 0) AS points FROM app_users u)
SELECT user_id, is_mentor OR (points >= 500 AND completed >= 10) AS is_mentor,
  NOT is_mentor AND (points >= 500 AND completed >= 10) AS promoted FROM stats
