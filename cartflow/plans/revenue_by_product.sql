-- Signed line revenue per product name: refunds subtract, chargebacks add.
SELECT product_name, CAST(SUM(CASE WHEN transaction_type = 'refund' THEN -(quantity * CAST(unit_price AS DECIMAL(18,2))) ELSE quantity * CAST(unit_price AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS revenue
FROM gold_transaction_lines
GROUP BY product_name
