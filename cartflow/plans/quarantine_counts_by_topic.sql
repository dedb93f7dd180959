-- Records of the event topics whose value is not one valid JSON object, per topic.
SELECT topic, COUNT(*) AS records
FROM topic_messages
WHERE topic IN ('transaction_events', 'user_events')
  AND NOT coalesce((CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT', false)
GROUP BY topic
