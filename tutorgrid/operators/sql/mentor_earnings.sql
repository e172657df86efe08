-- Per user: mentor flag, status and completed-session earnings and count.
WITH e AS (
  SELECT mentor_id, sum(amount_bdt - platform_fee_bdt) AS earn, count(*) AS cnt
  FROM bookings WHERE status = 'completed' GROUP BY mentor_id)
SELECT u.id AS user_id, m.id IS NOT NULL AS is_mentor, m.id AS mentor_id,
       CASE WHEN m.id IS NULL THEN 'none' ELSE m.status END AS status,
       coalesce(e.earn, 0)::BIGINT AS earnings_bdt, coalesce(e.cnt, 0)::BIGINT AS completed_count
FROM users u LEFT JOIN mentors m ON m.user_id = u.id LEFT JOIN e ON e.mentor_id = m.id
