-- The billing country with the most distinct purchase transactions.
SELECT country, COUNT(DISTINCT transaction_id) AS purchases
FROM gold_transaction_lines
WHERE transaction_type = 'purchase'
GROUP BY country
ORDER BY purchases DESC, country ASC
LIMIT 1
