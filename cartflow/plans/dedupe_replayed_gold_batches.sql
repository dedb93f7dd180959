-- Halve every distinct row of batches whose distinct rows all occur an even number of times.
WITH rows AS (
    SELECT batch_dir, transaction_id, user_id, product_name, country, currency, payment_method, quantity,
           CAST(unit_price AS DECIMAL(18,2)) AS unit_price, CAST(total AS DECIMAL(18,2)) AS total, transaction_type, "timestamp"
    FROM gold_transaction_lines
),
counted AS (SELECT batch_dir, transaction_id, user_id, product_name, country, currency, payment_method, quantity, unit_price, total, transaction_type, "timestamp", COUNT(*) AS n FROM rows GROUP BY ALL),
verdict AS (SELECT batch_dir, BOOL_AND(n % 2 = 0) AS replayed FROM counted GROUP BY batch_dir)
SELECT batch_dir, transaction_id, user_id, product_name, country, currency, payment_method, quantity, unit_price, total, transaction_type, "timestamp", replayed
FROM counted JOIN verdict USING (batch_dir), range(CASE WHEN replayed THEN n // 2 ELSE n END) AS copies(i)
