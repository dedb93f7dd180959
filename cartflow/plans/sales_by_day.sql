-- Sales per payload day (UTC) and currency: every stored line, and each (transaction_id, user_id, total) once.
WITH lines AS (
    SELECT CAST(timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS DATE) AS day, currency,
           transaction_id, user_id, CAST(total AS DECIMAL(18,2)) AS total
    FROM gold_transaction_lines
),
per_line AS (
    SELECT day, currency, COUNT(*) AS lines, SUM(total) AS line_sales FROM lines GROUP BY day, currency
),
per_txn AS (
    SELECT day, currency, COUNT(*) AS transactions, SUM(total) AS transaction_sales
    FROM (SELECT DISTINCT day, currency, transaction_id, user_id, total FROM lines)
    GROUP BY day, currency
)
SELECT l.day, l.currency, l.lines, l.line_sales, t.transactions, t.transaction_sales
FROM per_line l JOIN per_txn t ON l.day IS NOT DISTINCT FROM t.day AND l.currency = t.currency
