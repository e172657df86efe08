-- Tracked visits and visits whose raw query carries unique=true (a flag count).
SELECT count(*)::BIGINT AS total_visits,
       count(*) FILTER (WHERE query LIKE '%unique=true%')::BIGINT AS unique_visits
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/track-visit')
