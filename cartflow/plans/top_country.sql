-- The billing country with the most stored lines.
SELECT country, COUNT(*) AS purchases
FROM gold_transaction_lines
GROUP BY country
ORDER BY purchases DESC, country ASC
LIMIT 1
