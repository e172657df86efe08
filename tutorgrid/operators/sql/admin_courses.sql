-- Every course with mentor, link flag, syllabus size, paid students and platform revenue.
WITH sc AS (SELECT course_id, count(*) AS n FROM course_syllabus GROUP BY course_id),
pe AS (SELECT course_id, count(*) AS n, sum(platform_fee_bdt) AS fee FROM enrollments
       WHERE status IN ('active', 'completed') GROUP BY course_id)
SELECT c.id, c.title, c.status, c.mentor_id, m.display_name AS mentor_name, u.email AS mentor_email,
       (c.meeting_link IS NOT NULL AND regexp_replace(c.meeting_link, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '')
         AS has_meeting_link,
       coalesce(sc.n, 0)::BIGINT AS syllabus_count, coalesce(pe.n, 0)::BIGINT AS paid_students,
       coalesce(pe.fee, 0)::BIGINT AS platform_revenue_bdt,
       row_number() OVER (ORDER BY (c.status = 'pending') DESC, c.created_at DESC, c.id DESC)::INTEGER AS pos
FROM courses c LEFT JOIN mentors m ON m.id = c.mentor_id LEFT JOIN users u ON u.id = m.user_id
LEFT JOIN sc ON sc.course_id = c.id LEFT JOIN pe ON pe.course_id = c.id
