-- Reference result of enrollment outcomes, by brute force.
WITH e AS (
    SELECT coalesce(u.skill_level, 'unknown') AS skill_level, coalesce(i.difficulty, 'unknown') AS difficulty,
        CASE WHEN coalesce(u.primary_language, '') = '' OR coalesce(i.language, '') = '' THEN 'unset'
             WHEN u.primary_language = i.language THEN 'same' ELSE 'other' END AS language_match,
        e.status, (epoch_us(e.completed_at) - epoch_us(e.enrolled_at)) / 864e8 AS days
    FROM enrollments e LEFT JOIN app_users u ON u.id = e.user_id LEFT JOIN app_issues i ON i.id = e.issue_id
)
SELECT skill_level, difficulty, language_match, count(*) AS enrollments,
    count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'dropped') AS dropped,
    count(*) FILTER (status = 'stale') AS stale, count(*) FILTER (status = 'enrolled') AS active,
    count(*) FILTER (status = 'completed') / nullif(count(*) FILTER (status IN ('completed', 'dropped', 'stale')), 0) AS completion_rate,
    median(days) FILTER (status = 'completed') AS median_days
FROM e GROUP BY ALL
