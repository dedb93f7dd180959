-- The seven headline KPIs at the dashboard's line grain.
WITH spend AS (SELECT user_id, SUM(CAST(total AS DECIMAL(18,2))) AS s FROM gold_transaction_lines GROUP BY user_id),
products AS (SELECT product_name, COUNT(*) AS n FROM gold_transaction_lines GROUP BY product_name),
countries AS (SELECT country, COUNT(*) AS n FROM gold_transaction_lines GROUP BY country),
browsers AS (SELECT browser, COUNT(*) AS n FROM gold_user_events GROUP BY browser),
users AS (SELECT user_id, COUNT(*) AS n FROM gold_user_events GROUP BY user_id),
types AS (SELECT event_type, COUNT(*) AS n FROM gold_user_events GROUP BY event_type)
SELECT 'total_sales' AS kpi, CAST(NULL AS VARCHAR) AS subject, CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount, CAST(NULL AS BIGINT) AS "count"
FROM gold_transaction_lines HAVING COUNT(*) > 0
UNION ALL
(SELECT 'top_spender', user_id, CAST(s AS DECIMAL(28,2)), NULL FROM spend ORDER BY s DESC, user_id ASC LIMIT 1)
UNION ALL
(SELECT 'most_bought_product', product_name, NULL, n FROM products ORDER BY product_name ASC LIMIT 1)
UNION ALL
(SELECT 'top_country', country, NULL, n FROM countries ORDER BY n DESC, country ASC LIMIT 1)
UNION ALL
(SELECT 'most_used_browser', browser, NULL, n FROM browsers ORDER BY n DESC, browser ASC LIMIT 1)
UNION ALL
(SELECT 'most_active_user', user_id, NULL, n FROM users ORDER BY n DESC, user_id ASC LIMIT 1)
UNION ALL
(SELECT 'top_event_type', event_type, NULL, n FROM types ORDER BY n DESC, event_type ASC LIMIT 1)
