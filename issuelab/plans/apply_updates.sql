-- Reference result of the apply updates job, by brute force.
WITH ac AS (SELECT DISTINCT ON (action_id) * FROM user_actions ORDER BY action_id),
wd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY seq DESC) AS rn FROM ac WHERE kind = 'withdraw' AND enrollment_id IS NOT NULL) WHERE rn = 1),
pr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM ac WHERE kind = 'profile' AND user_id IS NOT NULL) WHERE rn = 1)
SELECT 'enrollment' AS entity, e.id AS entity_id, 'status' AS field, 'dropped' AS value FROM wd JOIN enrollments e ON e.id = wd.enrollment_id
  WHERE wd.user_id = e.user_id AND e.status = 'enrolled'
UNION ALL SELECT 'user', u.id, 'skill_level', pr.skill_level FROM pr JOIN app_users u ON u.id = pr.user_id
  WHERE pr.skill_level IN ('beginner', 'intermediate', 'advanced') AND pr.skill_level IS DISTINCT FROM u.skill_level
UNION ALL SELECT 'user', u.id, 'primary_language', pr.primary_language FROM pr JOIN app_users u ON u.id = pr.user_id
  WHERE pr.primary_language IS NOT NULL AND pr.primary_language IS DISTINCT FROM u.primary_language
