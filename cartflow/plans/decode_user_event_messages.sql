-- Every decodable user-event record as a typed row.
WITH rec AS (
    SELECT "partition", "offset", decode(value) AS t
    FROM topic_messages
    WHERE topic = 'user_events'
),
obj AS (
    SELECT * FROM rec WHERE (CASE WHEN json_valid(t) THEN json_type(t) END) = 'OBJECT'
),
ev AS (
    SELECT "partition", "offset",
        CASE WHEN json_type(t, '$.event_id') = 'VARCHAR' THEN json_extract_string(t, '$.event_id') END AS "event_id",
        CASE WHEN json_type(t, '$.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS "user_id",
        CASE WHEN json_type(t, '$.session_id') = 'VARCHAR' THEN json_extract_string(t, '$.session_id') END AS "session_id",
        CASE WHEN json_type(t, '$.event_type') = 'VARCHAR' THEN json_extract_string(t, '$.event_type') END AS "event_type",
        CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS "timestamp",
        CASE WHEN json_type(t, '$.page') = 'VARCHAR' THEN json_extract_string(t, '$.page') END AS "page",
        CASE WHEN json_type(t, '$.device') = 'VARCHAR' THEN json_extract_string(t, '$.device') END AS "device",
        CASE WHEN json_type(t, '$.browser') = 'VARCHAR' THEN json_extract_string(t, '$.browser') END AS "browser",
        CASE WHEN json_type(t, '$.ip_address') = 'VARCHAR' THEN json_extract_string(t, '$.ip_address') END AS "ip_address",
        CASE WHEN json_type(t, '$.country') = 'VARCHAR' THEN json_extract_string(t, '$.country') END AS "country",
        CASE WHEN json_type(t, '$.city') = 'VARCHAR' THEN json_extract_string(t, '$.city') END AS "city",
        CASE WHEN json_type(t, '$.search_query') = 'VARCHAR' THEN json_extract_string(t, '$.search_query') END AS "search_query",
        CASE WHEN json_type(t, '$.element_id') = 'VARCHAR' THEN json_extract_string(t, '$.element_id') END AS "element_id",
        CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id') END AS "product_id",
        CASE WHEN json_type(t, '$.quantity') = 'VARCHAR' THEN json_extract_string(t, '$.quantity') END AS "quantity"
    FROM obj
)
SELECT "partition", "offset", event_id, user_id, session_id, event_type, "timestamp",
       timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS event_time,
       page, device, browser, ip_address, country, city, search_query, element_id, product_id, quantity,
       CASE WHEN regexp_matches(quantity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS cart_quantity
FROM ev
