-- The alphabetically first product name and its line count.
SELECT product_name, COUNT(*) AS lines
FROM gold_transaction_lines
GROUP BY product_name
ORDER BY product_name ASC
LIMIT 1
