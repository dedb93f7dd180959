-- The user with the largest spend over distinct transactions.
SELECT user_id, SUM(total) AS spend
FROM (SELECT DISTINCT transaction_id, user_id, CAST(total AS DECIMAL(18,2)) AS total FROM gold_transaction_lines)
GROUP BY user_id
ORDER BY spend DESC, user_id ASC
LIMIT 1
