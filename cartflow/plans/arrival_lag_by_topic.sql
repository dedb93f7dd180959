-- Per event topic: decodable records with a parseable payload time, bucketed by broker time minus payload time.
WITH rec AS (
    SELECT topic, "timestamp" AS broker_time, decode(value) AS t
    FROM topic_messages
    WHERE topic IN ('transaction_events', 'user_events')
),
timed AS (
    SELECT topic, broker_time,
           CASE WHEN json_valid(t) THEN
               CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END
           END AS ts
    FROM rec
    WHERE (CASE WHEN json_valid(t) THEN json_type(t) END) = 'OBJECT'
),
lagged AS (
    SELECT topic, (epoch_us(broker_time) - epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) / 1000000.0 AS lag
    FROM timed
    WHERE TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL
)
SELECT topic,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE lag <= 60) AS within_minute,
       COUNT(*) FILTER (WHERE lag > 60 AND lag <= 3600) AS within_hour,
       COUNT(*) FILTER (WHERE lag > 3600 AND lag <= 86400) AS within_day,
       COUNT(*) FILTER (WHERE lag > 86400) AS over_a_day,
       CAST(MAX(lag) AS DOUBLE) AS max_lag_seconds
FROM lagged
GROUP BY topic
