-- Reference result of the leaderboard job, by brute force.
SELECT CAST(row_number() OVER (ORDER BY points_total DESC, id) AS INTEGER) AS rank, id AS user_id, github_username, points_total
FROM app_users ORDER BY points_total DESC, id LIMIT 10
