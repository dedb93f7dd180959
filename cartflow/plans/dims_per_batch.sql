-- Distinct (batch_dir, dimension, value) of the six per-batch dimensions.
SELECT DISTINCT batch_dir, 'users' AS dimension, user_id AS value FROM gold_user_events
UNION SELECT DISTINCT batch_dir, 'browser', browser FROM gold_user_events
UNION SELECT DISTINCT batch_dir, 'products', product_name FROM gold_transaction_lines
UNION SELECT DISTINCT batch_dir, 'country', country FROM gold_transaction_lines
UNION SELECT DISTINCT batch_dir, 'currency', currency FROM gold_transaction_lines
UNION SELECT DISTINCT batch_dir, 'payment_method', payment_method FROM gold_transaction_lines
