-- The 20 newest rated reviews per mentor with student name and booked stack.
WITH r AS (
  SELECT f.id AS feedback_id, b.mentor_id, f.student_rating AS rating, f.student_comment AS comment, b.stack,
         u.name AS student_name, f.created_at,
         row_number() OVER (PARTITION BY b.mentor_id ORDER BY f.created_at DESC, f.id DESC) AS pos
  FROM interview_feedback f JOIN bookings b ON b.id = f.booking_id LEFT JOIN users u ON u.id = b.student_id
  WHERE f.student_rating IS NOT NULL)
SELECT feedback_id, mentor_id, rating, comment, stack, student_name, created_at, pos::INTEGER AS pos
FROM r WHERE pos <= 20
