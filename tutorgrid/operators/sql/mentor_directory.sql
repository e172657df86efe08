-- Approved mentors with sorted tags, swept open future slot counts and rank.
WITH freed AS (
  SELECT DISTINCT slot_id FROM bookings
  WHERE status = 'pending_payment' AND hold_expires_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
swept AS (
  SELECT s.id, s.mentor_id, s.start_at,
         CASE WHEN s.status = 'held' AND f.slot_id IS NOT NULL THEN 'open' ELSE s.status END AS status
  FROM mentor_slots s LEFT JOIN freed f ON f.slot_id = s.id),
cnt AS (
  SELECT mentor_id, count(*) AS n FROM swept
  WHERE status = 'open' AND start_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY mentor_id),
tags AS (SELECT mentor_id, list_sort(list(DISTINCT stack)) AS stacks FROM mentor_stacks GROUP BY mentor_id)
SELECT m.id, m.user_id, m.display_name, m.headline, m.company, m.years_experience, m.hourly_rate_bdt,
       m.rating_avg, m.rating_count, m.sessions_completed,
       coalesce(t.stacks, []::VARCHAR[]) AS stacks, coalesce(c.n, 0)::BIGINT AS open_slots,
       row_number() OVER (ORDER BY m.rating_avg DESC, m.sessions_completed DESC, m.id)::INTEGER AS rank
FROM mentors m LEFT JOIN tags t ON t.mentor_id = m.id LEFT JOIN cnt c ON c.mentor_id = m.id
WHERE m.status = 'approved'
