WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT count(*) AS orders, sum(value) AS order_value
FROM shop_orders LEFT JOIN order_values USING (order_id)
WHERE year(order_date) = 2025 AND month(order_date) = 5
