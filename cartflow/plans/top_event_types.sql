-- Up to ten most frequent event types.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "count" DESC, event_type ASC) AS INTEGER) AS rank, event_type, "count"
FROM (SELECT event_type, COUNT(*) AS "count" FROM gold_user_events GROUP BY event_type)
ORDER BY rank
LIMIT 10
