-- Confirmed, completed and no-show sessions per mentor with student, feedback and payout.
SELECT b.id, b.mentor_id, b.status, b.stack, b.notes, s.start_at, s.end_at, b.student_id, u.name AS student_name,
       u.email AS student_email, b.meeting_link, f.student_rating, f.student_comment, f.mentor_verdict,
       f.mentor_notes, b.amount_bdt - b.platform_fee_bdt AS payout_bdt,
       row_number() OVER (PARTITION BY b.mentor_id ORDER BY s.start_at DESC, b.id DESC)::INTEGER AS pos
FROM bookings b LEFT JOIN mentor_slots s ON s.id = b.slot_id LEFT JOIN users u ON u.id = b.student_id
LEFT JOIN interview_feedback f ON f.booking_id = b.id
WHERE b.status IN ('confirmed', 'completed', 'no_show')
