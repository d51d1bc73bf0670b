WITH records AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001'
                THEN try_cast(trim(order_date) AS DATE) END AS day
    FROM order_inbox
), winners AS (
    SELECT * FROM records
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, record_id DESC) = 1
), order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
), current_orders AS (
    SELECT order_id, day AS order_date, status FROM winners
    UNION ALL SELECT order_id, order_date, status FROM shop_orders ANTI JOIN winners USING (order_id)
), refreshed AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, status, count(*) AS orders, sum(value) AS revenue
    FROM current_orders LEFT JOIN order_values USING (order_id) GROUP BY ALL
), earlier AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, status, count(*) AS orders
    FROM shop_orders GROUP BY ALL
)
SELECT refreshed.*, coalesce(earlier.orders, 0) AS orders_before
FROM refreshed LEFT JOIN earlier USING (order_month, status)
