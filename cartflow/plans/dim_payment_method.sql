-- Every distinct payment_method over all stored batches.
SELECT DISTINCT payment_method
FROM gold_transaction_lines
