-- Published courses of approved mentors after the enrollment sweep, in catalog order.
WITH od AS (
  SELECT course_id, count(*) AS n FROM enrollments
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY course_id),
sc AS (SELECT course_id, count(*) AS n FROM course_syllabus GROUP BY course_id),
c AS (
  SELECT c.*, CASE WHEN od.n IS NULL THEN c.enrolled_count ELSE greatest(c.enrolled_count - od.n, 0) END AS ec
  FROM courses c LEFT JOIN od ON od.course_id = c.id)
SELECT c.id, c.title, c.summary, c.stack, c.level, c.price_bdt, c.duration_weeks, c.total_hours, c.seat_limit,
       c.start_date, c.schedule_note, c.cover_url, c.mentor_id, m.display_name AS mentor_name,
       coalesce(sc.n, 0)::BIGINT AS syllabus_count, greatest(c.seat_limit - c.ec, 0)::INTEGER AS seats_left,
       row_number() OVER (ORDER BY c.start_date ASC NULLS LAST, c.id DESC)::INTEGER AS pos
FROM c JOIN mentors m ON m.id = c.mentor_id LEFT JOIN sc ON sc.course_id = c.id
WHERE c.status = 'published' AND m.status = 'approved'
