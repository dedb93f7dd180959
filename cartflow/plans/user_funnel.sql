-- Per user: cart events, purchase lines, and the distinct products added, bought, and both.
WITH obj AS (
    SELECT topic, decode(value) AS t
    FROM topic_messages
    WHERE topic IN ('user_events', 'transaction_events')
      AND (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
),
head AS (
    SELECT topic, t,
        CASE WHEN json_type(t, '$.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS user_id
    FROM obj
),
cart AS (
    SELECT user_id, json_extract_string(t, '$.event_type') AS step,
        CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id') END AS product_id
    FROM head
    WHERE topic = 'user_events' AND json_extract_string(t, '$.event_type') IN ('add_to_cart', 'remove_from_cart')
),
basket AS (
    SELECT user_id, UNNEST(CAST(json_extract(t, '$.products') AS JSON[])) AS e
    FROM head
    WHERE topic = 'transaction_events' AND json_extract_string(t, '$.transaction_type') = 'purchase'
      AND json_type(t, '$.products') = 'ARRAY'
),
steps AS (
    SELECT user_id, step, product_id FROM cart
    UNION ALL
    SELECT user_id, 'buy', CASE WHEN json_type(e, '$.product_id') = 'VARCHAR' THEN json_extract_string(e, '$.product_id') END
    FROM basket
),
valid AS (
    SELECT * FROM steps WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
shared AS (
    SELECT user_id, COUNT(*) AS n
    FROM (SELECT user_id, product_id FROM valid WHERE step = 'add_to_cart'
          INTERSECT SELECT user_id, product_id FROM valid WHERE step = 'buy')
    GROUP BY user_id
)
SELECT v.user_id,
    COUNT(*) FILTER (step = 'add_to_cart') AS cart_adds,
    COUNT(*) FILTER (step = 'remove_from_cart') AS cart_removes,
    COUNT(*) FILTER (step = 'buy') AS purchase_lines,
    COUNT(DISTINCT product_id) FILTER (step = 'add_to_cart') AS products_added,
    COUNT(DISTINCT product_id) FILTER (step = 'buy') AS products_bought,
    COALESCE(MAX(s.n), 0) AS products_added_and_bought
FROM valid v LEFT JOIN shared s ON v.user_id = s.user_id
GROUP BY v.user_id
