-- Distinct ids in each user's progress lists that name an item of an existing category.
WITH lists AS (
    SELECT id, 'topic' AS kind, completed_topics AS body FROM users
    UNION ALL SELECT id, 'resource', solved_resources FROM users
), usable AS (
    SELECT * FROM lists WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
), entries AS (
    SELECT DISTINCT id AS user_id, kind, unnest(json_extract_string(body, '$[*]')) AS entry FROM usable
), category AS (SELECT id, name FROM content WHERE kind = 'category'),
topic AS (
    SELECT t.id, t.category_id FROM content t JOIN category c ON c.id = t.category_id WHERE t.kind = 'topic'
), item AS (
    SELECT 'topic' AS kind, id, category_id FROM topic
    UNION ALL SELECT 'resource', r.id, t.category_id FROM content r JOIN topic t ON t.id = r.topic_id
    WHERE r.kind = 'resource'
)
SELECT e.user_id, i.category_id, c.name AS category_name,
       count(*) FILTER (i.kind = 'topic') AS topics_done,
       (SELECT count(*) FROM item a WHERE a.category_id = i.category_id AND a.kind = 'topic') AS topics_total,
       count(*) FILTER (i.kind = 'resource') AS resources_done,
       (SELECT count(*) FROM item a WHERE a.category_id = i.category_id AND a.kind = 'resource') AS resources_total
FROM entries e JOIN item i ON i.kind = e.kind AND i.id::VARCHAR = e.entry JOIN category c ON c.id = i.category_id
GROUP BY e.user_id, i.category_id, c.name
