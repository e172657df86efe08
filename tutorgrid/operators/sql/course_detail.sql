-- Course pages: catalog fields, mentor bio and experience, syllabus nested by position.
WITH od AS (
  SELECT course_id, count(*) AS n FROM enrollments
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY course_id),
sc AS (SELECT course_id, count(*) AS n,
              list({'position': position, 'title': title, 'detail': detail, 'est_hours': est_hours,
                    'covered_at': covered_at} ORDER BY position) AS items
       FROM course_syllabus GROUP BY course_id),
c AS (
  SELECT c.*, CASE WHEN od.n IS NULL THEN c.enrolled_count ELSE greatest(c.enrolled_count - od.n, 0) END AS ec
  FROM courses c LEFT JOIN od ON od.course_id = c.id)
SELECT c.id, c.title, c.stack, c.level, c.price_bdt, c.seat_limit, c.start_date, c.description, c.mentor_id,
       m.display_name AS mentor_name, m.bio AS mentor_bio, m.years_experience AS mentor_years,
       m.sessions_completed AS mentor_sessions, coalesce(sc.n, 0)::BIGINT AS syllabus_count,
       greatest(c.seat_limit - c.ec, 0)::INTEGER AS seats_left, coalesce(sc.items, []) AS syllabus
FROM c JOIN mentors m ON m.id = c.mentor_id LEFT JOIN sc ON sc.course_id = c.id
WHERE c.status = 'published' AND m.status = 'approved'
