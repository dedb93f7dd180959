-- Every stored line with quantity x unit price, negated for refunds only.
SELECT batch_dir, transaction_id, product_name, transaction_type, quantity,
       CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(CASE WHEN transaction_type = 'refund' THEN -(quantity * CAST(unit_price AS DECIMAL(18,2))) ELSE quantity * CAST(unit_price AS DECIMAL(18,2)) END AS DECIMAL(38,2)) AS revenue
FROM gold_transaction_lines
