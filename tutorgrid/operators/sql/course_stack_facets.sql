-- Distinct stacks of published courses with an approved mentor, in binary order.
SELECT stack, row_number() OVER (ORDER BY stack)::INTEGER AS pos
FROM (SELECT DISTINCT c.stack FROM courses c JOIN mentors m ON m.id = c.mentor_id
      WHERE c.status = 'published' AND m.status = 'approved')
