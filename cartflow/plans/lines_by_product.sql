-- Stored lines per product name.
SELECT product_name, COUNT(*) AS lines
FROM gold_transaction_lines
GROUP BY product_name
