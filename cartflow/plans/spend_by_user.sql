-- Sum of the stored total per user over the user's lines.
SELECT user_id, SUM(CAST(total AS DECIMAL(18,2))) AS spend
FROM gold_transaction_lines
GROUP BY user_id
