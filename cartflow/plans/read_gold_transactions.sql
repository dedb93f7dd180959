-- Every stored line, money as decimal(18,2), batch id from the batch directory.
SELECT regexp_replace(regexp_replace(batch_dir, '^gold/', ''), '_transformed$', '') AS batch_id, transaction_id, user_id, product_name, country, currency, payment_method, quantity,
       CAST(unit_price AS DECIMAL(18,2)) AS unit_price, CAST(total AS DECIMAL(18,2)) AS total, transaction_type, "timestamp"
FROM gold_transaction_lines
