-- Submitted payments of both products with item, time, purchase status and people.
SELECT p.id, CASE WHEN p.booking_id IS NOT NULL THEN 'booking' ELSE 'enrollment' END AS kind, p.amount_bdt,
       p.provider_txn_id, p.payer_msisdn, p.created_at,
       CASE WHEN p.booking_id IS NOT NULL THEN b.stack ELSE c.title END AS item,
       CASE WHEN p.booking_id IS NOT NULL THEN b.stack ELSE c.stack END AS stack,
       CASE WHEN p.booking_id IS NOT NULL THEN strftime(s.start_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(c.start_date, '%Y-%m-%d') END AS when_text,
       CASE WHEN p.booking_id IS NOT NULL THEN b.status ELSE e.status END AS purchase_status,
       CASE WHEN p.booking_id IS NOT NULL THEN mb.display_name ELSE mc.display_name END AS mentor_name,
       CASE WHEN p.booking_id IS NOT NULL THEN ub.name ELSE ue.name END AS student_name,
       CASE WHEN p.booking_id IS NOT NULL THEN ub.email ELSE ue.email END AS student_email,
       row_number() OVER (ORDER BY p.created_at, p.id)::INTEGER AS pos
FROM payments p
LEFT JOIN bookings b ON b.id = p.booking_id LEFT JOIN mentor_slots s ON s.id = b.slot_id
LEFT JOIN mentors mb ON mb.id = b.mentor_id LEFT JOIN users ub ON ub.id = b.student_id
LEFT JOIN enrollments e ON e.id = p.enrollment_id LEFT JOIN courses c ON c.id = e.course_id
LEFT JOIN mentors mc ON mc.id = c.mentor_id LEFT JOIN users ue ON ue.id = e.student_id
WHERE p.status = 'submitted'
