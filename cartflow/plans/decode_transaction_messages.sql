-- Every decodable transaction record as a typed nested row.
WITH rec AS (
    SELECT "partition", "offset", decode(value) AS t
    FROM topic_messages
    WHERE topic = 'transaction_events'
),
obj AS (
    SELECT * FROM rec WHERE (CASE WHEN json_valid(t) THEN json_type(t) END) = 'OBJECT'
),
txn AS (
    SELECT "partition", "offset", t,
        CASE WHEN json_type(t, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(t, '$.transaction_id') END AS transaction_id,
        CASE WHEN json_type(t, '$.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS user_id,
        CASE WHEN json_type(t, '$.transaction_type') = 'VARCHAR' THEN json_extract_string(t, '$.transaction_type') END AS transaction_type,
        CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS "timestamp",
        CASE WHEN json_type(t, '$.status') = 'VARCHAR' THEN json_extract_string(t, '$.status') END AS status,
        CASE WHEN json_type(t, '$.payment_method') = 'VARCHAR' THEN json_extract_string(t, '$.payment_method') END AS payment_method,
        CASE WHEN json_type(t, '$.currency') = 'VARCHAR' THEN json_extract_string(t, '$.currency') END AS currency,
        CASE WHEN json_type(t, '$.products') = 'ARRAY' THEN CAST(json_extract(t, '$.products') AS JSON[]) END AS products,
        CASE WHEN json_type(t, '$.subtotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.subtotal') AS DECIMAL(18,2)) END AS subtotal,
        CASE WHEN json_type(t, '$.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.tax') AS DECIMAL(18,2)) END AS tax,
        CASE WHEN json_type(t, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.total') AS DECIMAL(18,2)) END AS total,
        CASE WHEN json_type(t, '$.billing_address.country') = 'VARCHAR' THEN json_extract_string(t, '$.billing_address.country') END AS country
    FROM obj
),
exploded AS (
    SELECT txn.* EXCLUDE (products), UNNEST(products) AS e, generate_subscripts(products, 1) - 1 AS position
    FROM txn
),
lines AS (
    SELECT exploded.* EXCLUDE (e),
        CASE WHEN json_type(e, '$.product_id') = 'VARCHAR' THEN json_extract_string(e, '$.product_id') END AS product_id,
        CASE WHEN json_type(e, '$.product_name') = 'VARCHAR' THEN json_extract_string(e, '$.product_name') END AS product_name,
        CASE WHEN json_type(e, '$.category') = 'VARCHAR' THEN json_extract_string(e, '$.category') END AS category,
        CASE WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.quantity') AS BIGINT) END AS quantity,
        CASE WHEN json_type(e, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.unit_price') AS DECIMAL(18,2)) END AS unit_price
    FROM exploded
),
clean AS (
    SELECT * FROM lines
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_type IS NOT NULL
      AND product_id IS NOT NULL AND product_name IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
      AND country IS NOT NULL AND payment_method IS NOT NULL AND currency IS NOT NULL AND total IS NOT NULL
      AND "timestamp" IS NOT NULL
)
SELECT "partition", "offset", transaction_id, user_id, transaction_type, "timestamp",
       timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS event_time,
       status, payment_method, currency,
       list_transform(products, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {
           'product_id': CASE WHEN json_type(e, '$.product_id') = 'VARCHAR' THEN json_extract_string(e, '$.product_id') END,
           'product_name': CASE WHEN json_type(e, '$.product_name') = 'VARCHAR' THEN json_extract_string(e, '$.product_name') END,
           'category': CASE WHEN json_type(e, '$.category') = 'VARCHAR' THEN json_extract_string(e, '$.category') END,
           'quantity': CASE WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.quantity') AS BIGINT) END,
           'unit_price': CASE WHEN json_type(e, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.unit_price') AS DECIMAL(18,2)) END} END) AS products,
       subtotal, tax, total,
       CASE WHEN json_type(t, '$.billing_address') = 'OBJECT' THEN {'street': CASE WHEN json_type(t, '$.billing_address.street') = 'VARCHAR' THEN json_extract_string(t, '$.billing_address.street') END, 'city': CASE WHEN json_type(t, '$.billing_address.city') = 'VARCHAR' THEN json_extract_string(t, '$.billing_address.city') END, 'state': CASE WHEN json_type(t, '$.billing_address.state') = 'VARCHAR' THEN json_extract_string(t, '$.billing_address.state') END, 'zip_code': CASE WHEN json_type(t, '$.billing_address.zip_code') = 'VARCHAR' THEN json_extract_string(t, '$.billing_address.zip_code') END, 'country': CASE WHEN json_type(t, '$.billing_address.country') = 'VARCHAR' THEN json_extract_string(t, '$.billing_address.country') END} END AS billing_address,
       CASE WHEN json_type(t, '$.shipping_address') = 'OBJECT' THEN {'street': CASE WHEN json_type(t, '$.shipping_address.street') = 'VARCHAR' THEN json_extract_string(t, '$.shipping_address.street') END, 'city': CASE WHEN json_type(t, '$.shipping_address.city') = 'VARCHAR' THEN json_extract_string(t, '$.shipping_address.city') END, 'state': CASE WHEN json_type(t, '$.shipping_address.state') = 'VARCHAR' THEN json_extract_string(t, '$.shipping_address.state') END, 'zip_code': CASE WHEN json_type(t, '$.shipping_address.zip_code') = 'VARCHAR' THEN json_extract_string(t, '$.shipping_address.zip_code') END, 'country': CASE WHEN json_type(t, '$.shipping_address.country') = 'VARCHAR' THEN json_extract_string(t, '$.shipping_address.country') END} END AS shipping_address,
       CASE WHEN json_type(t, '$.original_transaction_id') = 'VARCHAR' THEN json_extract_string(t, '$.original_transaction_id') END AS original_transaction_id
FROM txn
