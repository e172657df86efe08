-- Price of every logged slot or seat claim whose target exists.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'POST' AND path IN ('/bookings', '/enrollments')),
p AS (
  SELECT request_id, ts, path,
         CASE WHEN path = '/bookings' THEN
                CASE WHEN json_exists(body, '$.slot_id') THEN json_extract_string(body, '$.slot_id')
                     ELSE json_extract_string(body, '$.slotId') END
              ELSE
                CASE WHEN json_exists(body, '$.course_id') THEN json_extract_string(body, '$.course_id')
                     ELSE json_extract_string(body, '$.courseId') END
         END AS raw
  FROM (SELECT * REPLACE (CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                               THEN body END AS body) FROM r)
  WHERE body IS NOT NULL),
t AS (
  SELECT *, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS txt FROM p),
c AS (
  SELECT request_id, ts, CASE WHEN path = '/bookings' THEN 'booking' ELSE 'enrollment' END AS kind,
         CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+') THEN TRY_CAST(txt AS BIGINT) END AS target_id
  FROM t),
priced AS (
  SELECT c.*, m.hourly_rate_bdt AS amount_bdt FROM c JOIN mentor_slots s ON s.id = c.target_id
  JOIN mentors m ON m.id = s.mentor_id WHERE c.kind = 'booking'
  UNION ALL
  SELECT c.*, co.price_bdt FROM c JOIN courses co ON co.id = c.target_id WHERE c.kind = 'enrollment')
SELECT request_id, kind, target_id, amount_bdt, (amount_bdt * 20) // 100 AS fee_bdt,
       amount_bdt - (amount_bdt * 20) // 100 AS payout_bdt, ts + INTERVAL 30 MINUTES AS hold_expires_at,
       'manual:' || kind || ':' || target_id::VARCHAR || ':1' AS idempotency_key
FROM priced
