-- Every thread with its turns in id order.
SELECT user_id, resource_type, resource_id, count(*)::BIGINT AS n,
       list({'id': id, 'role': role, 'content': content, 'created_at': created_at} ORDER BY id) AS turns
FROM ai_followup_messages GROUP BY ALL
