-- The 500 newest bookings after the sweep with names, payout and latest payment.
WITH sb AS (
  SELECT *, CASE WHEN status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
                 THEN 'expired' ELSE status END AS st FROM bookings),
top AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS pos FROM sb),
lp AS (
  SELECT p.booking_id, p.id, p.provider_txn_id,
         CASE WHEN p.status = 'initiated' AND sb.st = 'expired' THEN 'failed' ELSE p.status END AS st,
         row_number() OVER (PARTITION BY p.booking_id ORDER BY p.id DESC) AS r
  FROM payments p JOIN sb ON sb.id = p.booking_id)
SELECT t.id, t.st AS status, t.created_at, s.start_at, t.mentor_id, m.display_name AS mentor_name, t.student_id,
       u.name AS student_name, t.amount_bdt, t.platform_fee_bdt, t.amount_bdt - t.platform_fee_bdt AS mentor_payout_bdt,
       lp.id AS payment_id, lp.st AS payment_status, lp.provider_txn_id, t.pos::INTEGER AS pos
FROM top t LEFT JOIN mentor_slots s ON s.id = t.slot_id LEFT JOIN mentors m ON m.id = t.mentor_id
LEFT JOIN users u ON u.id = t.student_id LEFT JOIN lp ON lp.booking_id = t.id AND lp.r = 1
WHERE t.pos <= 500
