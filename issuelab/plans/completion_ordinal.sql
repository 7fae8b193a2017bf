-- Reference result of the completion ordinal job, by brute force.
SELECT id AS enrollment_id, user_id,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY completed_at NULLS LAST, id) AS INTEGER) AS ordinal
FROM enrollments WHERE status = 'completed'
