-- Each enrollment after the sweep with course, mentor, latest payment and syllabus progress.
WITH se AS (
  SELECT *, CASE WHEN status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
                 THEN 'expired' ELSE status END AS st FROM enrollments),
lp AS (
  SELECT p.enrollment_id, p.id,
         CASE WHEN p.status = 'initiated' AND se.st = 'expired' THEN 'failed' ELSE p.status END AS st,
         row_number() OVER (PARTITION BY p.enrollment_id ORDER BY p.id DESC) AS r
  FROM payments p LEFT JOIN se ON se.id = p.enrollment_id WHERE p.enrollment_id IS NOT NULL),
sc AS (SELECT course_id, count(*) AS n, count(covered_at) AS cov FROM course_syllabus GROUP BY course_id)
SELECT se.id, se.student_id, se.course_id, se.st AS status, se.amount_bdt, se.hold_expires_at, se.created_at,
       c.title AS course_title, m.display_name AS mentor_name, lp.id AS payment_id, lp.st AS payment_status,
       coalesce(sc.n, 0)::BIGINT AS syllabus_count, coalesce(sc.cov, 0)::BIGINT AS covered_count,
       CASE WHEN se.st IN ('active', 'completed') THEN c.meeting_link END AS meeting_link,
       row_number() OVER (PARTITION BY se.student_id ORDER BY se.created_at DESC, se.id DESC)::INTEGER AS pos
FROM se LEFT JOIN courses c ON c.id = se.course_id LEFT JOIN mentors m ON m.id = c.mentor_id
LEFT JOIN lp ON lp.enrollment_id = se.id AND lp.r = 1 LEFT JOIN sc ON sc.course_id = se.course_id
