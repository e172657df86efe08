-- Approved mentors' profiles with tags and up to 20 newest rated reviews nested.
WITH tags AS (SELECT mentor_id, list_sort(list(DISTINCT stack)) AS stacks FROM mentor_stacks GROUP BY mentor_id),
r AS (
  SELECT b.mentor_id, f.id, f.student_rating AS rating, f.student_comment AS comment, b.stack,
         u.name AS student_name, f.created_at,
         row_number() OVER (PARTITION BY b.mentor_id ORDER BY f.created_at DESC, f.id DESC) AS pos
  FROM interview_feedback f JOIN bookings b ON b.id = f.booking_id LEFT JOIN users u ON u.id = b.student_id
  WHERE f.student_rating IS NOT NULL),
rv AS (
  SELECT mentor_id, list({'rating': rating, 'comment': comment, 'stack': stack, 'student_name': student_name,
                          'created_at': created_at} ORDER BY pos) AS reviews
  FROM r WHERE pos <= 20 GROUP BY mentor_id)
SELECT m.id, m.display_name, m.headline, m.bio, m.company, m.hourly_rate_bdt, m.created_at AS member_since,
       coalesce(t.stacks, []::VARCHAR[]) AS stacks, coalesce(rv.reviews, []) AS reviews
FROM mentors m LEFT JOIN tags t ON t.mentor_id = m.id LEFT JOIN rv ON rv.mentor_id = m.id
WHERE m.status = 'approved'
