-- Spend per user with each (transaction_id, user_id, total) counted once.
SELECT user_id, SUM(total) AS spend
FROM (SELECT DISTINCT transaction_id, user_id, CAST(total AS DECIMAL(18,2)) AS total FROM gold_transaction_lines)
GROUP BY user_id
