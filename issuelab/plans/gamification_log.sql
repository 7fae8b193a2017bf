-- Reference result of the gamification log job, by brute force.
WITH ck AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE kind = 'check' ORDER BY action_id),
cj AS (SELECT c.*, e.id IS NOT NULL AS found, coalesce(c.user_id = e.user_id, false) AS owner_ok, e.status AS estatus
       FROM ck c LEFT JOIN enrollments e ON e.id = c.enrollment_id),
fo AS (SELECT enrollment_id, min(seq) AS first_ok FROM cj WHERE found AND owner_ok GROUP BY 1),
dec AS (SELECT cj.action_id, cj.enrollment_id, cj.user_id, cj.seq, cj.ts,
   CASE WHEN NOT found THEN 'not_found' WHEN NOT owner_ok THEN 'not_owner'
        WHEN estatus = 'enrolled' AND seq = fo.first_ok THEN 'completed' ELSE 'not_enrolled' END AS outcome
   FROM cj LEFT JOIN fo USING (enrollment_id)),
done AS (SELECT * FROM dec WHERE outcome = 'completed'),
st AS (SELECT user_id, count(*) AS n FROM enrollments WHERE status = 'completed' GROUP BY 1),
fs AS (SELECT user_id, min(seq) AS s FROM done GROUP BY 1),
ledger AS (SELECT action_id, user_id, 'merged_pr' AS reason, 100 AS points FROM done
  UNION ALL SELECT d.action_id, d.user_id, 'first_contribution', 50 FROM done d JOIN fs ON fs.user_id = d.user_id AND fs.s = d.seq
    LEFT JOIN st ON st.user_id = d.user_id WHERE coalesce(st.n, 0) = 0),
enr_after AS (SELECT e.user_id, CASE WHEN d.enrollment_id IS NOT NULL THEN 'completed' ELSE e.status END AS status
  FROM enrollments e LEFT JOIN done d ON d.enrollment_id = e.id),
stats AS (SELECT u.id AS user_id, u.is_mentor,
   (SELECT count(*) FROM enr_after e WHERE e.user_id = u.id AND e.status = 'completed') AS completed,
   coalesce((SELECT sum(points) FROM points_log p WHERE p.user_id = u.id), 0)
     + coalesce((SELECT sum(points) FROM ledger l WHERE l.user_id = u.id), 0) AS points FROM app_users u),
met AS (SELECT user_id, 'first_pr_merged' AS t FROM stats WHERE completed >= 1
  UNION ALL SELECT user_id, '5_prs_merged' FROM stats WHERE completed >= 5
  UNION ALL SELECT user_id, '10_prs_merged' FROM stats WHERE completed >= 10
  UNION ALL SELECT user_id, 'mentor_promoted' FROM stats WHERE points >= 500 AND completed >= 10),
nb AS (SELECT m.user_id, b.id AS badge_id, b.trigger_condition FROM met m JOIN badges b ON b.trigger_condition = m.t
  WHERE NOT EXISTS (SELECT 1 FROM user_badges ub WHERE ub.user_id = m.user_id AND ub.badge_id = b.id))
SELECT user_id, reason AS event_type, CAST(points AS INTEGER) AS points, CAST(NULL AS BIGINT) AS badge_id FROM ledger
UNION ALL SELECT user_id, 'badge_earned', CAST(NULL AS INTEGER), badge_id FROM nb
