-- Distinct purchase transactions per billing country.
SELECT country, COUNT(DISTINCT transaction_id) AS purchases
FROM gold_transaction_lines
WHERE transaction_type = 'purchase'
GROUP BY country
