-- Every distinct user_id over all stored batches.
SELECT DISTINCT user_id
FROM gold_user_events
