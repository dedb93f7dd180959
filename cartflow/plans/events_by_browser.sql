-- Stored user events per browser.
SELECT browser, COUNT(*) AS "events"
FROM gold_user_events
GROUP BY browser
