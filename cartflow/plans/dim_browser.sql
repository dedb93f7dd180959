-- Every distinct browser over all stored batches.
SELECT DISTINCT browser
FROM gold_user_events
