-- Every course with swept seat count, syllabus size, paid students and net earnings.
WITH od AS (
  SELECT course_id, count(*) AS n FROM enrollments
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY course_id),
sc AS (SELECT course_id, count(*) AS n FROM course_syllabus GROUP BY course_id),
pe AS (SELECT course_id, count(*) AS n, sum(amount_bdt - platform_fee_bdt) AS net FROM enrollments
       WHERE status IN ('active', 'completed') GROUP BY course_id),
c AS (
  SELECT c.*, CASE WHEN od.n IS NULL THEN c.enrolled_count ELSE greatest(c.enrolled_count - od.n, 0) END AS ec
  FROM courses c LEFT JOIN od ON od.course_id = c.id)
SELECT c.id, c.mentor_id, c.title, c.status, c.price_bdt, c.seat_limit, c.ec::INTEGER AS enrolled_count,
       greatest(c.seat_limit - c.ec, 0)::INTEGER AS seats_left, coalesce(sc.n, 0)::BIGINT AS syllabus_count,
       coalesce(pe.n, 0)::BIGINT AS paid_students, coalesce(pe.net, 0)::BIGINT AS net_earnings_bdt,
       row_number() OVER (PARTITION BY c.mentor_id ORDER BY c.created_at DESC, c.id DESC)::INTEGER AS pos
FROM c LEFT JOIN sc ON sc.course_id = c.id LEFT JOIN pe ON pe.course_id = c.id
