-- Logged sign-ups: blank and already registered emails refused, the first sign-up of an email wins.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/register'),
p AS (
  SELECT request_id, ts, body IS NOT NULL AS okj,
         json_extract_string(body, '$.email') AS raw_email
  FROM (SELECT * REPLACE (CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body) FROM r)),
c AS (
  SELECT request_id, ts, okj, CASE WHEN okj THEN raw_email END AS email,
         okj AND regexp_replace(coalesce(raw_email, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AS filled
  FROM p),
t AS (
  SELECT c.*, coalesce(c.email IN (SELECT email FROM users WHERE email IS NOT NULL), false) AS taken FROM c),
f AS (
  SELECT t.*, row_number() OVER (PARTITION BY CASE WHEN filled AND NOT taken THEN email END
                                 ORDER BY ts, request_id) AS k
  FROM t)
SELECT request_id, email,
       (okj AND filled AND NOT taken AND k = 1) AS accepted,
       CASE WHEN NOT okj THEN 'bad_json' WHEN NOT filled THEN 'email_blank'
            WHEN taken OR k > 1 THEN 'email_taken' END AS reason
FROM f
