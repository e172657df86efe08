-- Starter slots of approved mentors at the three template times not already taken.
WITH t AS (
  SELECT * FROM (VALUES (TIMESTAMPTZ '2025-06-02 14:00:00+00'), (TIMESTAMPTZ '2025-06-03 15:00:00+00'),
                        (TIMESTAMPTZ '2025-06-04 16:00:00+00')) v(start_at))
SELECT m.id AS mentor_id, t.start_at, t.start_at + INTERVAL 30 MINUTES AS end_at, 'open' AS status
FROM mentors m, t
WHERE m.status = 'approved'
  AND NOT EXISTS (SELECT 1 FROM mentor_slots s WHERE s.mentor_id = m.id AND s.start_at = t.start_at)
