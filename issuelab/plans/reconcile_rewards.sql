-- Reference result of the reward reconciliation, by brute force.
WITH saved AS (SELECT user_id, reason AS event_type, count(*) AS n FROM points_log
               WHERE reason IN ('merged_pr', 'first_contribution', 'streak') GROUP BY ALL
               UNION ALL SELECT user_id, 'badge_earned', count(*) FROM user_badges GROUP BY ALL),
logged AS (SELECT user_id, event_type, count(*) AS n FROM gamification_events
           WHERE event_type IN ('merged_pr', 'first_contribution', 'streak', 'badge_earned') GROUP BY ALL)
SELECT coalesce(s.user_id, l.user_id) AS user_id, coalesce(s.event_type, l.event_type) AS event_type,
       coalesce(s.n, 0) AS recorded, coalesce(l.n, 0) AS logged, coalesce(s.n, 0) - coalesce(l.n, 0) AS difference
FROM saved s FULL JOIN logged l ON s.user_id IS NOT DISTINCT FROM l.user_id AND s.event_type = l.event_type
WHERE coalesce(s.n, 0) <> coalesce(l.n, 0)
