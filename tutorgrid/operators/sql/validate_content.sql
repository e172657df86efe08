-- Required fields of logged suggestion posts, untrimmed: the first missing one.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/user-suggestions'),
p AS (
  SELECT request_id, body IS NOT NULL AS okj, json_extract_string(body, '$.type') AS t,
         json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.url') AS url
  FROM (SELECT * REPLACE (CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                               THEN body END AS body) FROM r))
SELECT request_id,
       CASE WHEN NOT okj THEN 'bad_json' WHEN coalesce(t, '') = '' THEN 'type'
            WHEN coalesce(title, '') = '' THEN 'title' WHEN coalesce(url, '') = '' THEN 'url' END AS reason
FROM p
