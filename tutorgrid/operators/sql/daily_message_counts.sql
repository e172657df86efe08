-- Stored questions (role exactly 'user') per user and UTC day.
SELECT user_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS sent
FROM ai_followup_messages WHERE role = 'user' AND user_id IS NOT NULL GROUP BY ALL
