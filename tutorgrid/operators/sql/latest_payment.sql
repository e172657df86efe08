-- Latest payment (highest id) of every booking and enrollment.
WITH lp AS (
  SELECT *, row_number() OVER (PARTITION BY booking_id, enrollment_id ORDER BY id DESC) AS r FROM payments)
SELECT 'booking' AS kind, b.id AS purchase_id, lp.id AS payment_id, lp.provider, lp.status AS payment_status,
       lp.provider_txn_id, lp.amount_bdt
FROM bookings b LEFT JOIN lp ON lp.booking_id = b.id AND lp.enrollment_id IS NULL AND lp.r = 1
UNION ALL
SELECT 'enrollment', e.id, lp.id, lp.provider, lp.status, lp.provider_txn_id, lp.amount_bdt
FROM enrollments e LEFT JOIN lp ON lp.enrollment_id = e.id AND lp.booking_id IS NULL AND lp.r = 1
