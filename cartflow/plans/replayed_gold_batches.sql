-- Batches whose distinct stored rows all occur an even number of times.
WITH counted AS (
    SELECT batch_dir, transaction_id, user_id, product_name, country, currency, payment_method, quantity,
           unit_price, total, transaction_type, "timestamp", COUNT(*) AS n
    FROM gold_transaction_lines
    GROUP BY ALL
)
SELECT batch_dir
FROM counted
GROUP BY batch_dir
HAVING BOOL_AND(n % 2 = 0)
