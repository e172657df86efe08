-- Non-cancelled slots after the sweep with their live booking, numbered per mentor.
WITH sb AS (
  SELECT *, CASE WHEN status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
                 THEN 'expired' ELSE status END AS st
  FROM bookings),
freed AS (
  SELECT DISTINCT slot_id FROM bookings
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
swept AS (
  SELECT s.*, CASE WHEN s.status = 'held' AND f.slot_id IS NOT NULL THEN 'open' ELSE s.status END AS st
  FROM mentor_slots s LEFT JOIN freed f ON f.slot_id = s.id)
SELECT s.id, s.mentor_id, s.start_at, s.end_at, s.st AS status, s.meeting_link,
       b.id AS booking_id, b.st AS booking_status, b.stack,
       row_number() OVER (PARTITION BY s.mentor_id ORDER BY s.start_at, s.id)::INTEGER AS pos
FROM swept s
LEFT JOIN sb b ON b.slot_id = s.id AND b.st IN ('pending_payment', 'payment_review', 'confirmed', 'completed')
WHERE s.st <> 'cancelled'
