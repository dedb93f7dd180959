-- Sum of total over distinct (transaction_id, user_id, total) triples.
SELECT SUM(total) AS total_sales
FROM (SELECT DISTINCT transaction_id, user_id, CAST(total AS DECIMAL(18,2)) AS total FROM gold_transaction_lines)
HAVING COUNT(*) > 0
