-- Records per listed topic, undecodable and repeated ones included.
SELECT topic, COUNT(*) AS messages
FROM topic_messages
WHERE topic IN ('transaction_events', 'user_events')
GROUP BY topic
