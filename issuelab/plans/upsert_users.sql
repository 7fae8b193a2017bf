-- Reference result of the upsert users job, by brute force.
WITH lg AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE kind = 'login' AND github_id IS NOT NULL ORDER BY action_id),
a AS (SELECT github_id, arg_max(github_username, seq) AS un,
        arg_max(email, seq) FILTER (WHERE coalesce(email, '') <> '') AS em,
        arg_max(avatar_url, seq) FILTER (WHERE coalesce(avatar_url, '') <> '') AS av FROM lg GROUP BY 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY github_id ORDER BY id) AS rn FROM app_users) WHERE rn = 1)
SELECT a.github_id, a.un AS github_username, coalesce(a.em, s.email) AS email, coalesce(a.av, s.avatar_url) AS avatar_url,
  CASE WHEN s.id IS NULL THEN 'beginner' ELSE s.skill_level END AS skill_level,
  CAST(CASE WHEN s.id IS NULL THEN 0 ELSE s.points_total END AS BIGINT) AS points_total,
  CASE WHEN s.id IS NULL THEN false ELSE s.is_mentor END AS is_mentor, s.id IS NULL AS is_new
FROM a LEFT JOIN s ON s.github_id = a.github_id
