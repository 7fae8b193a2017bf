-- Reference result of the earned badges job, by brute force.
SELECT ub.user_id, ub.id AS user_badge_id, ub.badge_id, b.name, b.description, ub.earned_at,
  CAST(row_number() OVER (PARTITION BY ub.user_id ORDER BY ub.earned_at DESC NULLS LAST, ub.badge_id, ub.id) AS INTEGER) AS position
FROM user_badges ub JOIN badges b ON b.id = ub.badge_id
