WITH stages(pos, stage, method, path) AS (
    VALUES (1, 'directory', 'GET', '/mentors'), (2, 'profile', 'GET', '/mentor-detail'),
           (3, 'slots', 'GET', '/mentor-slots'), (4, 'claim', 'POST', '/bookings'),
           (5, 'payment', 'POST', '/payments/submit')
), visit AS (
    SELECT DISTINCT date_trunc('week', a.ts)::DATE AS week, a.user_id, s.pos, (a.ts, a.request_id) AS moment
    FROM api_requests a JOIN stages s USING (method, path) WHERE a.user_id IS NOT NULL
), s1 AS (SELECT week, user_id, min(moment) AS moment FROM visit WHERE pos = 1 GROUP BY ALL),
s2 AS (SELECT v.week, v.user_id, min(v.moment) AS moment FROM visit v JOIN s1 p USING (week, user_id)
       WHERE v.pos = 2 AND v.moment > p.moment GROUP BY ALL),
s3 AS (SELECT v.week, v.user_id, min(v.moment) AS moment FROM visit v JOIN s2 p USING (week, user_id)
       WHERE v.pos = 3 AND v.moment > p.moment GROUP BY ALL),
s4 AS (SELECT v.week, v.user_id, min(v.moment) AS moment FROM visit v JOIN s3 p USING (week, user_id)
       WHERE v.pos = 4 AND v.moment > p.moment GROUP BY ALL),
s5 AS (SELECT v.week, v.user_id, min(v.moment) AS moment FROM visit v JOIN s4 p USING (week, user_id)
       WHERE v.pos = 5 AND v.moment > p.moment GROUP BY ALL),
reached AS (
    SELECT week, 1 AS pos FROM s1 UNION ALL SELECT week, 2 FROM s2 UNION ALL SELECT week, 3 FROM s3
    UNION ALL SELECT week, 4 FROM s4 UNION ALL SELECT week, 5 FROM s5
)
SELECT w.week, s.pos, s.stage, (SELECT count(*) FROM reached r WHERE r.week = w.week AND r.pos = s.pos) AS users
FROM (SELECT DISTINCT week FROM visit) w CROSS JOIN stages s
