-- Distinct exact tags held by approved mentors, in binary order.
SELECT stack, row_number() OVER (ORDER BY stack)::INTEGER AS pos
FROM (SELECT DISTINCT s.stack FROM mentor_stacks s JOIN mentors m ON m.id = s.mentor_id WHERE m.status = 'approved')
