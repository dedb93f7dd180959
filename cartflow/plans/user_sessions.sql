-- A user's events in time order; a pause of more than 30 minutes starts the next session.
WITH obj AS (
    SELECT topic, partition, "offset", "timestamp" AS broker_time, key, value, decode(value) AS t
    FROM topic_messages
    WHERE topic IN ('user_events', 'transaction_events')
      AND (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
),
events AS (
    SELECT CASE WHEN json_type(t, '$.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS user_id,
        timezone('UTC', TRY_CAST(CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS TIMESTAMPTZ)) AS moment,
        CASE WHEN json_type(t, '$.event_type') = 'VARCHAR' THEN json_extract_string(t, '$.event_type') END AS event_type,
        CASE WHEN json_type(t, '$.page') = 'VARCHAR' THEN json_extract_string(t, '$.page') END AS page
    FROM obj
    WHERE topic = 'user_events'
),
gaps AS (
    SELECT *, COALESCE(moment - LAG(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE, true) AS starts
    FROM events
    WHERE user_id IS NOT NULL AND moment IS NOT NULL
),
numbered AS (
    SELECT *, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT user_id, MIN(moment) AS session_start, MAX(moment) AS session_end, COUNT(*) AS events,
    COUNT(*) FILTER (event_type = 'add_to_cart') AS cart_adds, COUNT(DISTINCT page) AS pages
FROM numbered
GROUP BY user_id, session
