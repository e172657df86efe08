-- Paid enrollments per course with student, goal, payout and join time.
SELECT e.id AS enrollment_id, e.course_id, c.mentor_id, e.student_id, u.name AS student_name,
       u.email AS student_email, e.goal, e.amount_bdt - e.platform_fee_bdt AS payout_bdt, e.created_at AS joined_at,
       row_number() OVER (PARTITION BY e.course_id ORDER BY e.created_at, e.id)::INTEGER AS pos
FROM enrollments e JOIN courses c ON c.id = e.course_id LEFT JOIN users u ON u.id = e.student_id
WHERE e.status IN ('active', 'completed')
