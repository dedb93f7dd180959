-- Pairs of names in the same purchase; lift is the pair's share over the product of both names' shares.
WITH baskets AS (
    SELECT DISTINCT transaction_id, product_name FROM gold_transaction_lines WHERE transaction_type = 'purchase'
),
names AS (
    SELECT product_name, COUNT(*) AS n FROM baskets GROUP BY product_name
),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS baskets
    FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.product_name < b.product_name
    GROUP BY ALL
)
SELECT product_a, product_b, baskets,
    baskets * (SELECT COUNT(DISTINCT transaction_id) FROM baskets)::DOUBLE / (x.n * y.n) AS lift
FROM pairs JOIN names x ON x.product_name = product_a JOIN names y ON y.product_name = product_b
