WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders,
           count(*) FILTER (status = 'refunded') / count(*) AS refund_rate,
           sum(value) AS revenue_all,
           sum(value) FILTER (status = 'completed') AS revenue_completed,
           sum(value) FILTER (status = 'refunded') AS revenue_refunded
    FROM shop_orders LEFT JOIN order_values USING (order_id)
    GROUP BY ALL
)
SELECT *, sum(revenue_completed) OVER (ORDER BY order_month) AS running_completed FROM months
