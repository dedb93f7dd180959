-- Stored user events per user_id.
SELECT user_id, COUNT(*) AS "events"
FROM gold_user_events
GROUP BY user_id
