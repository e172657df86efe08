-- Suggestions created by valid logged posts, with the author's email and name, newest first.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/user-suggestions'),
p AS (
  SELECT *, body IS NOT NULL AS okj,
         CASE WHEN json_exists(body, '$.topic_id') THEN json_extract_string(body, '$.topic_id')
              ELSE json_extract_string(body, '$.topicId') END AS topic_raw
  FROM (SELECT * REPLACE (CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body) FROM r)),
s AS (
  SELECT request_id AS id, user_id, json_extract_string(body, '$.type') AS type,
         json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.url') AS url,
         CASE WHEN regexp_full_match(regexp_replace(topic_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(topic_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS topic_id,
         ts AS created_at
  FROM p
  WHERE okj AND coalesce(json_extract_string(body, '$.type'), '') <> ''
    AND coalesce(json_extract_string(body, '$.title'), '') <> '' AND coalesce(json_extract_string(body, '$.url'), '') <> '')
SELECT s.id, s.user_id, s.type, s.title, s.url, s.topic_id, 'pending' AS status, s.created_at,
       u.email AS user_email, u.name AS user_name,
       row_number() OVER (ORDER BY s.created_at DESC, s.id DESC)::INTEGER AS pos
FROM s LEFT JOIN users u ON u.id = s.user_id
