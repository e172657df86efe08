-- Every mentor with the owning user's email and name and the sorted tags.
WITH tags AS (SELECT mentor_id, list_sort(list(DISTINCT stack)) AS stacks FROM mentor_stacks GROUP BY mentor_id)
SELECT m.id, m.user_id, m.display_name, m.status, m.hourly_rate_bdt, m.created_at, u.email, u.name AS user_name,
       coalesce(t.stacks, []::VARCHAR[]) AS stacks,
       row_number() OVER (ORDER BY m.created_at DESC, m.id DESC)::INTEGER AS pos
FROM mentors m LEFT JOIN users u ON u.id = m.user_id LEFT JOIN tags t ON t.mentor_id = m.id
