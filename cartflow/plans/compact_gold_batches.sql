-- Every stored line with the day of its batch label.
SELECT CAST(strptime(regexp_extract(batch_dir, '(\d{4}-\d{2}-\d{2})_[^/]*$', 1), '%Y-%m-%d') AS DATE) AS day,
       batch_dir, transaction_id, user_id, product_name, country, currency, payment_method, quantity,
       CAST(unit_price AS DECIMAL(18,2)) AS unit_price, CAST(total AS DECIMAL(18,2)) AS total, transaction_type, "timestamp"
FROM gold_transaction_lines
