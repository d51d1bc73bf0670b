WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT year(order_date)::INTEGER AS order_year,
       sum(value) FILTER (status = 'completed') AS revenue_completed,
       sum(value) FILTER (status = 'refunded') AS revenue_refunded,
       sum(value) FILTER (status = 'pending') AS revenue_pending
FROM shop_orders LEFT JOIN order_values USING (order_id) GROUP BY ALL
