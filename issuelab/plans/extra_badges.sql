-- Reference result of the extra badges job, by brute force.
WITH done AS (SELECT * FROM enrollments WHERE status = 'completed'),
d AS (SELECT DISTINCT user_id, CAST(completed_at AS DATE) AS d FROM done WHERE completed_at IS NOT NULL),
isl AS (SELECT user_id, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS g FROM d),
met AS (SELECT DISTINCT user_id, 'first_enrollment' AS t FROM enrollments
  UNION ALL SELECT e.user_id, '3_languages_contributed' FROM done e JOIN app_issues i ON i.id = e.issue_id
    WHERE i.language IS NOT NULL GROUP BY e.user_id HAVING count(DISTINCT i.language) >= 3
  UNION ALL SELECT DISTINCT user_id, '7_day_streak' FROM isl GROUP BY user_id, g HAVING count(*) >= 7)
SELECT m.user_id, b.id AS badge_id, b.trigger_condition FROM met m JOIN badges b ON b.trigger_condition = m.t
WHERE NOT EXISTS (SELECT 1 FROM user_badges ub WHERE ub.user_id = m.user_id AND ub.badge_id = b.id)
