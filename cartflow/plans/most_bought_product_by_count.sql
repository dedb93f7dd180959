-- The product name with the most stored lines; ties go to the smallest name.
SELECT product_name, COUNT(*) AS lines
FROM gold_transaction_lines
GROUP BY product_name
ORDER BY lines DESC, product_name ASC
LIMIT 1
