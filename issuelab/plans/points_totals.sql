-- Reference result of the points totals job, by brute force.
SELECT u.id AS user_id, CAST(coalesce(s.p, 0) AS BIGINT) AS points_total, u.points_total AS stored_total,
  coalesce(s.p, 0) IS DISTINCT FROM u.points_total AS differs
FROM app_users u LEFT JOIN (SELECT user_id, sum(points) AS p FROM points_log GROUP BY 1) s ON s.user_id = u.id
