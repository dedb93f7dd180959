-- Transactions that reached the bus within 24 hours, per hour of their own time and currency.
WITH txn AS (
    SELECT "timestamp" AS broker_time, decode(value) AS t
    FROM topic_messages
    WHERE topic = 'transaction_events' AND (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
),
timed AS (
    SELECT broker_time,
        TRY_CAST(CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS TIMESTAMPTZ) AS moment,
        CASE WHEN json_type(t, '$.currency') = 'VARCHAR' THEN json_extract_string(t, '$.currency') END AS currency,
        CASE WHEN json_type(t, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.total') AS DECIMAL(18,2)) END AS total
    FROM txn
)
SELECT date_trunc('hour', timezone('UTC', moment)) AS hour, currency, COUNT(*) AS transactions, CAST(SUM(total) AS DECIMAL(28,2)) AS sales
FROM timed
WHERE moment IS NOT NULL AND currency IS NOT NULL AND total IS NOT NULL
  AND epoch_us(broker_time) - epoch_us(moment) <= 86400000000
GROUP BY ALL
