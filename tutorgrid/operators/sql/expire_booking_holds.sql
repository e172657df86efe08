-- Rows changed by the booking hold sweep.
WITH od AS (
  SELECT id, slot_id FROM bookings
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
expired AS (SELECT id FROM bookings WHERE status = 'expired' UNION SELECT id FROM od)
SELECT 'booking' AS entity, id, 'pending_payment' AS old_status, 'expired' AS new_status FROM od
UNION ALL
SELECT 'slot', s.id, s.status, 'open' FROM mentor_slots s WHERE s.status = 'held' AND s.id IN (SELECT slot_id FROM od)
UNION ALL
SELECT 'payment', p.id, p.status, 'failed' FROM payments p
WHERE p.status = 'initiated' AND p.booking_id IN (SELECT id FROM expired)
