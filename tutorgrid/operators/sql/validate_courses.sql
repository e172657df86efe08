-- Logged course creates and full edits: the first failed rule and the normalised level.
WITH d AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method IN ('POST', 'PUT') AND path = '/mentor/courses'),
r AS (
  SELECT * REPLACE (CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                         THEN body END AS body)
  FROM d),
s AS (SELECT * FROM r WHERE method = 'POST' OR (body IS NOT NULL AND json_exists(body, '$.title'))),
f AS (
  SELECT request_id, body IS NOT NULL AS okj,
         nullif(regexp_replace(json_extract_string(body, '$.title'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title,
         nullif(regexp_replace(json_extract_string(body, '$.stack'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS stack,
         regexp_replace(json_extract_string(body, '$.price_bdt'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_t,
         regexp_replace(json_extract_string(body, '$.duration_weeks'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS weeks_t,
         regexp_replace(json_extract_string(body, '$.seat_limit'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS seats_t,
         lower(coalesce(regexp_replace(json_extract_string(body, '$.level'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS lvl,
         nullif(regexp_replace(json_extract_string(body, '$.meeting_link'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS link,
         nullif(regexp_replace(json_extract_string(body, '$.start_date'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS start
  FROM s),
n AS (
  SELECT *,
         CASE WHEN regexp_full_match(price_t, '[+-]?[0-9]+') THEN TRY_CAST(price_t AS BIGINT) END AS price,
         coalesce(CASE WHEN regexp_full_match(weeks_t, '[+-]?[0-9]+') THEN TRY_CAST(weeks_t AS BIGINT) END, 4) AS weeks,
         coalesce(CASE WHEN regexp_full_match(seats_t, '[+-]?[0-9]+') THEN TRY_CAST(seats_t AS BIGINT) END, 20) AS seats
  FROM f),
v AS (
  SELECT request_id, lvl,
         CASE WHEN NOT okj THEN 'bad_json' WHEN title IS NULL THEN 'title' WHEN stack IS NULL THEN 'stack'
              WHEN price IS NULL OR price < 100 OR price > 100000 THEN 'price'
              WHEN weeks < 1 OR weeks > 104 THEN 'weeks' WHEN seats < 1 OR seats > 1000 THEN 'seats'
              WHEN lvl NOT IN ('', 'beginner', 'intermediate', 'advanced') THEN 'level'
              WHEN link IS NOT NULL AND NOT starts_with(link, 'https://') THEN 'link'
              WHEN start IS NOT NULL AND (NOT regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                          OR TRY_STRPTIME(start, '%Y-%m-%d') IS NULL) THEN 'start_date'
         END AS reason
  FROM n)
SELECT request_id, reason, CASE WHEN reason IS NULL THEN CASE WHEN lvl = '' THEN 'beginner' ELSE lvl END END AS level_out
FROM v
