-- Every distinct country over all stored batches.
SELECT DISTINCT country
FROM gold_transaction_lines
