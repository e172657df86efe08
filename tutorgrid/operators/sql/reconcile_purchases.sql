WITH purchase AS (
    SELECT 'booking' AS kind, id, status, amount_bdt FROM bookings
    UNION ALL SELECT 'enrollment', id, status, amount_bdt FROM enrollments
), paid AS (
    SELECT 'booking' AS kind, booking_id AS id, max(id) AS payment_id FROM payments
    WHERE booking_id IS NOT NULL GROUP BY booking_id
    UNION ALL SELECT 'enrollment', enrollment_id, max(id) FROM payments
    WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id
), agreeing(purchase_status, payment_status) AS (
    VALUES ('pending_payment', 'initiated'), ('payment_review', 'submitted'), ('confirmed', 'paid'),
           ('completed', 'paid'), ('no_show', 'paid'), ('active', 'paid'), ('expired', 'failed'),
           ('cancelled', 'failed'), ('cancelled', 'refund_pending'), ('cancelled', 'refunded')
), compared AS (
    SELECT u.kind, u.id, u.status, u.amount_bdt, p.id AS payment_id, p.status AS payment_status,
           p.amount_bdt AS paid_bdt
    FROM purchase u LEFT JOIN paid USING (kind, id) LEFT JOIN payments p ON p.id = paid.payment_id
), slot AS (
    SELECT s.id, s.status,
           CASE WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = s.id
                             AND b.status IN ('pending_payment', 'payment_review')) THEN 'held'
                WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.slot_id = s.id
                             AND b.status IN ('confirmed', 'completed', 'no_show')) THEN 'booked'
                ELSE 'free' END AS expected
    FROM mentor_slots s
), seat AS (
    SELECT c.id, c.enrolled_count, (SELECT count(*) FROM enrollments e WHERE e.course_id = c.id
        AND e.status IN ('pending_payment', 'payment_review', 'active', 'completed')) AS seats
    FROM courses c
)
SELECT kind, id, 'no_payment' AS problem, CAST(NULL AS VARCHAR) AS expected, CAST(NULL AS VARCHAR) AS found
FROM compared WHERE payment_id IS NULL
UNION ALL SELECT kind, id, 'payment_status', status, payment_status FROM compared
WHERE payment_id IS NOT NULL AND (status, payment_status) NOT IN (SELECT (purchase_status, payment_status) FROM agreeing)
UNION ALL SELECT kind, id, 'amount', amount_bdt::VARCHAR, paid_bdt::VARCHAR FROM compared WHERE amount_bdt <> paid_bdt
UNION ALL SELECT 'slot', id, 'slot_status', expected, status FROM slot
WHERE status <> expected AND NOT (expected = 'free' AND status IN ('open', 'cancelled'))
UNION ALL SELECT 'course', id, 'seats', seats::VARCHAR, enrolled_count::VARCHAR FROM seat WHERE enrolled_count <> seats
