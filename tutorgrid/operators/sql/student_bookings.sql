-- Each booking after the sweep with slot times, mentor, latest payment, feedback and masked link.
WITH sb AS (
  SELECT *, CASE WHEN status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
                 THEN 'expired' ELSE status END AS st FROM bookings),
lp AS (
  SELECT p.booking_id, p.id,
         CASE WHEN p.status = 'initiated' AND sb.st = 'expired' THEN 'failed' ELSE p.status END AS st,
         row_number() OVER (PARTITION BY p.booking_id ORDER BY p.id DESC) AS r
  FROM payments p LEFT JOIN sb ON sb.id = p.booking_id WHERE p.booking_id IS NOT NULL)
SELECT b.id, b.student_id, b.st AS status, b.stack, b.amount_bdt, b.hold_expires_at, b.created_at, s.start_at,
       s.end_at, b.mentor_id, m.display_name AS mentor_name, lp.id AS payment_id, lp.st AS payment_status,
       f.student_rating, f.mentor_verdict,
       CASE WHEN b.st IN ('confirmed', 'completed') THEN b.meeting_link END AS meeting_link,
       row_number() OVER (PARTITION BY b.student_id ORDER BY s.start_at DESC, b.id DESC)::INTEGER AS pos
FROM sb b JOIN mentor_slots s ON s.id = b.slot_id JOIN mentors m ON m.id = b.mentor_id
LEFT JOIN lp ON lp.booking_id = b.id AND lp.r = 1 LEFT JOIN interview_feedback f ON f.booking_id = b.id
