-- Reference result of the confirm contributions job, by brute force.
WITH ck AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE kind = 'check' ORDER BY action_id),
cj AS (SELECT c.*, e.id IS NOT NULL AS found, coalesce(c.user_id = e.user_id, false) AS owner_ok, e.status AS estatus
       FROM ck c LEFT JOIN enrollments e ON e.id = c.enrollment_id),
fo AS (SELECT enrollment_id, min(seq) AS first_ok FROM cj WHERE found AND owner_ok GROUP BY 1),
dec AS (SELECT cj.action_id, cj.enrollment_id, cj.user_id, cj.seq, cj.ts,
   CASE WHEN NOT found THEN 'not_found' WHEN NOT owner_ok THEN 'not_owner'
        WHEN estatus = 'enrolled' AND seq = fo.first_ok THEN 'completed' ELSE 'not_enrolled' END AS outcome
   FROM cj LEFT JOIN fo USING (enrollment_id))
SELECT action_id, enrollment_id, user_id, outcome, CASE WHEN outcome = 'completed' THEN ts END AS completed_at FROM dec
