-- Records of the event topics whose value is not one valid JSON object.
SELECT topic, "partition", "offset", decode(value) AS raw, timezone('UTC', "timestamp") AS broker_time
FROM topic_messages
WHERE topic IN ('transaction_events', 'user_events')
  AND NOT coalesce((CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT', false)
