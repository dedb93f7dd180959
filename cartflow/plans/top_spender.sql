-- The user with the largest line-grain spend; ties go to the smallest user_id.
SELECT user_id, SUM(CAST(total AS DECIMAL(18,2))) AS spend
FROM gold_transaction_lines
GROUP BY user_id
ORDER BY spend DESC, user_id ASC
LIMIT 1
