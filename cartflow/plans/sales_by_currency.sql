-- Stored lines and line-grain sales per currency.
SELECT currency, COUNT(*) AS lines, SUM(CAST(total AS DECIMAL(18,2))) AS line_sales
FROM gold_transaction_lines
GROUP BY currency
