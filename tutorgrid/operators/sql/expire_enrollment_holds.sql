-- Rows changed by the enrollment hold sweep.
WITH od AS (
  SELECT id, course_id FROM enrollments
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
expired AS (SELECT id FROM enrollments WHERE status = 'expired' UNION SELECT id FROM od),
per_course AS (SELECT course_id, count(*) AS n FROM od GROUP BY course_id)
SELECT 'enrollment' AS entity, id, 'pending_payment' AS old_status, 'expired' AS new_status,
       NULL::INTEGER AS old_count, NULL::INTEGER AS new_count FROM od
UNION ALL
SELECT 'payment', p.id, p.status, 'failed', NULL, NULL FROM payments p
WHERE p.status = 'initiated' AND p.enrollment_id IN (SELECT id FROM expired)
UNION ALL
SELECT 'course', c.id, NULL, NULL, c.enrolled_count, greatest(c.enrolled_count - pc.n, 0)::INTEGER
FROM courses c JOIN per_course pc ON pc.course_id = c.id
WHERE greatest(c.enrolled_count - pc.n, 0) <> c.enrolled_count
