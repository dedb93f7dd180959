-- Ten product names with the lowest signed revenue (refunds negated).

SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue ASC, product_name ASC) AS INTEGER) AS rank, product_name, revenue
FROM (
    SELECT product_name, CAST(SUM(CASE WHEN transaction_type = 'refund' THEN -(quantity * CAST(unit_price AS DECIMAL(18,2))) ELSE quantity * CAST(unit_price AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS revenue
    FROM gold_transaction_lines
    GROUP BY product_name
)
ORDER BY rank
LIMIT 10
