-- Every distinct currency over all stored batches.
SELECT DISTINCT currency
FROM gold_transaction_lines
