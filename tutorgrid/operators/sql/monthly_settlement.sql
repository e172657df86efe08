WITH earned AS (
    SELECT b.mentor_id, date_trunc('month', s.start_at)::DATE AS month, 1 AS session, 0 AS seat,
           b.amount_bdt, b.platform_fee_bdt
    FROM bookings b JOIN mentor_slots s ON s.id = b.slot_id WHERE b.status = 'completed'
    UNION ALL
    SELECT c.mentor_id, date_trunc('month', e.created_at)::DATE, 0, 1, e.amount_bdt, e.platform_fee_bdt
    FROM enrollments e JOIN courses c ON c.id = e.course_id WHERE e.status IN ('active', 'completed')
), months AS (
    SELECT mentor_id, month, sum(session)::BIGINT AS sessions, sum(seat)::BIGINT AS seats,
           sum(amount_bdt)::BIGINT AS gross_bdt, sum(platform_fee_bdt)::BIGINT AS fee_bdt
    FROM earned GROUP BY mentor_id, month
)
SELECT *, gross_bdt - fee_bdt AS payout_bdt,
       (SELECT sum(e.gross_bdt - e.fee_bdt)::BIGINT FROM months e
        WHERE e.mentor_id = m.mentor_id AND e.month <= m.month) AS to_date_bdt
FROM months m
