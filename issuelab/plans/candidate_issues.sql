-- Reference result of the candidate issues job, by brute force.
WITH u AS (SELECT id AS user_id, skill_level, primary_language, coalesce(primary_language <> '', false) AS has_lang FROM app_users), pool AS (SELECT id AS issue_id, difficulty, language FROM app_issues WHERE state = 'open' AND difficulty IS NOT NULL), cand AS (SELECT u.user_id, p.issue_id, true AS strict FROM u JOIN pool p ON p.difficulty = u.skill_level AND p.language = u.primary_language WHERE u.has_lang
  UNION ALL SELECT u.user_id, p.issue_id, false FROM u JOIN pool p ON p.difficulty = u.skill_level WHERE NOT u.has_lang)
SELECT * FROM cand
