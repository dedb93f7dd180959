-- Latest cart addition per user and product with no removal or purchase at or after it.
WITH obj AS (
    SELECT topic, partition, "offset", "timestamp" AS broker_time, key, value, decode(value) AS t
    FROM topic_messages
    WHERE topic IN ('user_events', 'transaction_events')
      AND (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
),
head AS (
    SELECT topic, t, CASE WHEN json_type(t, '$.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS user_id,
        timezone('UTC', TRY_CAST(CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS TIMESTAMPTZ)) AS moment,
        CASE WHEN json_type(t, '$.event_type') = 'VARCHAR' THEN json_extract_string(t, '$.event_type') END AS event_type,
        CASE WHEN json_type(t, '$.transaction_type') = 'VARCHAR' THEN json_extract_string(t, '$.transaction_type') END AS transaction_type
    FROM obj
),
cart AS (
    SELECT user_id, CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id') END AS product_id, moment, event_type,
        CASE WHEN json_type(t, '$.quantity') = 'VARCHAR' THEN json_extract_string(t, '$.quantity') END AS quantity
    FROM head
    WHERE topic = 'user_events' AND event_type IN ('add_to_cart', 'remove_from_cart')
),
basket AS (
    SELECT user_id, moment, UNNEST(CAST(json_extract(t, '$.products') AS JSON[])) AS e
    FROM head
    WHERE topic = 'transaction_events' AND transaction_type = 'purchase' AND json_type(t, '$.products') = 'ARRAY'
),
settled AS (
    SELECT user_id, product_id, moment FROM cart WHERE event_type = 'remove_from_cart'
    UNION ALL
    SELECT user_id, CASE WHEN json_type(e, '$.product_id') = 'VARCHAR' THEN json_extract_string(e, '$.product_id') END, moment FROM basket
),
added AS (
    SELECT user_id, product_id, moment, MAX(TRY_CAST(quantity AS BIGINT)) AS quantity
    FROM cart
    WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY user_id, product_id, moment
)
SELECT user_id, product_id, moment AS added_at, quantity
FROM added a
WHERE moment = (SELECT MAX(moment) FROM added b WHERE b.user_id = a.user_id AND b.product_id = a.product_id)
  AND NOT EXISTS (SELECT 1 FROM settled s WHERE s.user_id = a.user_id AND s.product_id = a.product_id AND s.moment >= a.moment)
