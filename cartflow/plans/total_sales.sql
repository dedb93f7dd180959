-- Sum of the stored total over every transaction line; no row for an empty table.
SELECT SUM(CAST(total AS DECIMAL(18,2))) AS total_sales
FROM gold_transaction_lines
HAVING COUNT(*) > 0
