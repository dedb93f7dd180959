-- The user_id with the most stored user events; ties go to the smallest value.
SELECT user_id, COUNT(*) AS "events"
FROM gold_user_events
GROUP BY user_id
ORDER BY "events" DESC, user_id ASC
LIMIT 1
