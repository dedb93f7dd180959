-- The browser with the most stored user events; ties go to the smallest value.
SELECT browser, COUNT(*) AS "events"
FROM gold_user_events
GROUP BY browser
ORDER BY "events" DESC, browser ASC
LIMIT 1
