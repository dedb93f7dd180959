-- Equal topic, key and value are one message: its first delivery and the number of them.
WITH obj AS (
    SELECT topic, partition, "offset", "timestamp" AS broker_time, key, value, decode(value) AS t
    FROM topic_messages
    WHERE topic IN ('user_events', 'transaction_events')
      AND (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, key, value ORDER BY broker_time, partition, "offset") AS i,
        COUNT(*) OVER (PARTITION BY topic, key, value) AS deliveries
    FROM obj
)
SELECT topic, partition, "offset", broker_time, t AS data, deliveries FROM numbered WHERE i = 1
