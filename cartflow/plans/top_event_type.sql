-- The event_type with the most stored user events; ties go to the smallest value.
SELECT event_type, COUNT(*) AS "count"
FROM gold_user_events
GROUP BY event_type
ORDER BY "count" DESC, event_type ASC
LIMIT 1
