-- Stored lines per billing country, every transaction type.
SELECT country, COUNT(*) AS purchases
FROM gold_transaction_lines
GROUP BY country
