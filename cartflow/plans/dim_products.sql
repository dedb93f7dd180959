-- Every distinct product_name over all stored batches.
SELECT DISTINCT product_name
FROM gold_transaction_lines
