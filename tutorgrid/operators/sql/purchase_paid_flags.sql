-- Whether any payment of each booking and enrollment is paid.
SELECT 'booking' AS kind, b.id, b.status,
       EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = b.id AND p.status = 'paid') AS paid
FROM bookings b
UNION ALL
SELECT 'enrollment', e.id, e.status,
       EXISTS (SELECT 1 FROM payments p WHERE p.enrollment_id = e.id AND p.status = 'paid')
FROM enrollments e
