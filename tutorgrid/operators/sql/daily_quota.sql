-- Each logged follow-up: refused by the first failing rule, or by the quota of stored questions
-- of that user on the UTC day of the request created before it (limit 10).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/ai/followup'),
p AS (
  SELECT request_id, ts, user_id, body IS NOT NULL AS okj,
         json_extract_string(body, '$.type') AS t, json_extract_string(body, '$.message') AS msg,
         regexp_replace(json_extract_string(body, '$.id'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text
  FROM (SELECT * REPLACE (CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body) FROM r)),
e AS (
  SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS rid FROM p),
f AS (
  SELECT *, CASE WHEN NOT okj THEN 'bad_json' WHEN user_id IS NULL THEN 'unauthenticated'
                 WHEN regexp_replace(coalesce(t, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
                   OR regexp_replace(coalesce(msg, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
                   OR rid IS NULL OR rid = 0 THEN 'missing'
                 WHEN t NOT IN ('solution', 'topic', 'subtopic') THEN 'bad_type' END AS early
  FROM e),
u AS (
  SELECT f.request_id, count(m.id) AS used
  FROM f LEFT JOIN ai_followup_messages m
    ON m.role = 'user' AND m.user_id = f.user_id
   AND (m.created_at AT TIME ZONE 'UTC')::DATE = (f.ts AT TIME ZONE 'UTC')::DATE AND m.created_at < f.ts
  WHERE f.early IS NULL GROUP BY f.request_id)
SELECT f.request_id, f.user_id,
       coalesce(f.early, CASE WHEN u.used >= 10 THEN 'quota' END) IS NULL AS admitted,
       coalesce(f.early, CASE WHEN u.used >= 10 THEN 'quota' END) AS reason,
       u.used::BIGINT AS used
FROM f LEFT JOIN u ON u.request_id = f.request_id
