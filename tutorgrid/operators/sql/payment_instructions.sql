-- A manual-transfer statement per booking and enrollment after both hold sweeps.
WITH sb AS (
  SELECT id, amount_bdt, hold_expires_at,
         CASE WHEN status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
              THEN 'expired' ELSE status END AS st FROM bookings),
se AS (
  SELECT id, amount_bdt, hold_expires_at,
         CASE WHEN status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
              THEN 'expired' ELSE status END AS st FROM enrollments),
lp AS (
  SELECT p.booking_id, p.enrollment_id,
         CASE WHEN p.status = 'initiated' AND (b.st = 'expired' OR e.st = 'expired') THEN 'failed' ELSE p.status END AS st,
         row_number() OVER (PARTITION BY p.booking_id, p.enrollment_id ORDER BY p.id DESC) AS r
  FROM payments p LEFT JOIN sb b ON b.id = p.booking_id LEFT JOIN se e ON e.id = p.enrollment_id),
rows AS (
  SELECT 'booking' AS kind, b.id, b.st AS purchase_status, lp.st AS payment_status, b.hold_expires_at, b.amount_bdt,
         'MOCK-' || b.id::VARCHAR AS reference
  FROM sb b LEFT JOIN lp ON lp.booking_id = b.id AND lp.enrollment_id IS NULL AND lp.r = 1
  UNION ALL
  SELECT 'enrollment', e.id, e.st, lp.st, e.hold_expires_at, e.amount_bdt, 'CLASS-' || e.id::VARCHAR
  FROM se e LEFT JOIN lp ON lp.enrollment_id = e.id AND lp.booking_id IS NULL AND lp.r = 1)
SELECT kind, id, purchase_status, payment_status, hold_expires_at, amount_bdt, reference, 'manual' AS provider,
       MAP {'provider': 'manual', 'merchant_number': '01700000000', 'amount_bdt': amount_bdt::VARCHAR,
            'reference': reference,
            'hold_expires_at': coalesce(strftime(hold_expires_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), ''),
            'note': 'Send the exact amount to the merchant number, write the reference in the payment note, then submit the transaction id before the hold ends.'} AS instructions
FROM rows
