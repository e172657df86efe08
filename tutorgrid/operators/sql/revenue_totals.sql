-- Totals over completed interview sessions.
SELECT count(*)::BIGINT AS completed_sessions, coalesce(sum(amount_bdt), 0)::BIGINT AS gross_bdt,
       coalesce(sum(platform_fee_bdt), 0)::BIGINT AS platform_revenue_bdt,
       coalesce(sum(amount_bdt - platform_fee_bdt), 0)::BIGINT AS mentor_payouts_bdt
FROM bookings WHERE status = 'completed'
