WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT sum(value) AS revenue_all, sum(value) FILTER (status = 'completed') AS revenue_completed
FROM shop_orders JOIN order_values USING (order_id)
