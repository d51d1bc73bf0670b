WITH cells AS (
    SELECT 'order_inbox' AS table_name,
           unnest(['order_id', 'customer_id', 'order_date', 'status']) AS column_name,
           unnest([order_id IS NULL, customer_id IS NULL, order_date IS NULL, status IS NULL]) AS absent
    FROM order_inbox
    UNION ALL
    SELECT 'customer_feed',
           unnest(['customer_id', 'name', 'email', 'region', 'signup_date']),
           unnest([customer_id IS NULL, name IS NULL, email IS NULL, region IS NULL, signup_date IS NULL])
    FROM customer_feed WHERE op <> 'delete'
)
SELECT table_name, column_name, count(*) FILTER (absent) AS null_rows, count(*) AS checked_rows
FROM cells GROUP BY ALL HAVING null_rows > 0
