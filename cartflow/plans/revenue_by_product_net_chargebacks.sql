-- Line revenue per product name with refunds and chargebacks both subtracted.
SELECT product_name, CAST(SUM(CASE WHEN transaction_type = 'refund' OR transaction_type = 'chargeback' THEN -(quantity * CAST(unit_price AS DECIMAL(18,2))) ELSE quantity * CAST(unit_price AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS revenue
FROM gold_transaction_lines
GROUP BY product_name
