-- Mean student rating (half up, two decimals, computed in integers) and count per mentor.
WITH r AS (
  SELECT b.mentor_id, sum(f.student_rating)::BIGINT AS s, count(*) AS n
  FROM interview_feedback f JOIN bookings b ON b.id = f.booking_id
  WHERE f.student_rating IS NOT NULL GROUP BY b.mentor_id)
SELECT m.id AS mentor_id,
       CASE WHEN r.n IS NULL THEN 0::DECIMAL(3,2)
            ELSE (((200 * r.s + r.n) // (2 * r.n))::DECIMAL(5,0) * 0.01::DECIMAL(2,2))::DECIMAL(3,2) END AS rating_avg,
       coalesce(r.n, 0)::BIGINT AS rating_count
FROM mentors m LEFT JOIN r ON r.mentor_id = m.id
