-- Stored user events per event_type.
SELECT event_type, COUNT(*) AS "count"
FROM gold_user_events
GROUP BY event_type
