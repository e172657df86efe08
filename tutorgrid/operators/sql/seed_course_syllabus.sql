SELECT c.id AS course_id, t.position, t.title, CAST(3.0 AS DECIMAL(4, 1)) AS est_hours
FROM courses c CROSS JOIN (
    VALUES (1, 'Complexity, and reading a problem properly'),
           (2, 'Two pointers, sliding window, prefix sums'),
           (3, 'Sorting, binary search, and binary search on the answer'),
           (4, 'Graphs: BFS, DFS, and shortest paths'),
           (5, 'Dynamic programming that actually makes sense'),
           (6, 'Interview simulation and post-mortem')
) t(position, title)
WHERE c.id NOT IN (SELECT course_id FROM course_syllabus WHERE course_id IS NOT NULL)
