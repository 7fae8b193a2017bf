-- Reference result of the filter feed job, by brute force.
WITH rec AS (
WITH u AS (
    SELECT id AS user_id, skill_level, primary_language,
           coalesce(primary_language <> '', false) AS has_lang
    FROM app_users
), pool AS (
    SELECT id AS issue_id, difficulty, language FROM app_issues
    WHERE state = 'open' AND difficulty IS NOT NULL
), enr AS (
    SELECT DISTINCT user_id, issue_id FROM enrollments
), strict AS (
    SELECT u.user_id, p.issue_id FROM u JOIN pool p
      ON p.difficulty = u.skill_level AND p.language = u.primary_language
    WHERE u.has_lang
      AND NOT EXISTS (SELECT 1 FROM enr e WHERE e.user_id = u.user_id AND e.issue_id = p.issue_id)
), broad_users AS (
    SELECT user_id, skill_level, has_lang AS broadened FROM u
    WHERE NOT has_lang OR user_id NOT IN (SELECT user_id FROM strict)
), broad AS (
    SELECT b.user_id, p.issue_id, b.broadened FROM broad_users b JOIN pool p ON p.difficulty = b.skill_level
    WHERE NOT EXISTS (SELECT 1 FROM enr e WHERE e.user_id = b.user_id AND e.issue_id = p.issue_id)
), cand AS (
    SELECT user_id, issue_id, false AS broadened FROM strict
    UNION ALL SELECT user_id, issue_id, broadened FROM broad
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY issue_id) AS rank FROM cand
)
SELECT r.user_id, r.issue_id, CAST(r.rank AS INTEGER) AS rank, i.title,
       coalesce(i.difficulty, 'unknown') AS difficulty, i.language,
       rp.name AS repo_name, rp.owner AS repo_owner, r.broadened
FROM ranked r JOIN app_issues i ON i.id = r.issue_id
LEFT JOIN app_repos rp ON rp.id = i.repo_id
WHERE r.rank <= 10
)
SELECT user_id, issue_id, rank, difficulty, language FROM rec
