WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       CASE WHEN email IS NULL THEN 'unknown_customer' WHEN salt IS NULL THEN 'unsalted'
            ELSE 'visible' END AS visibility,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(value) AS revenue
FROM shop_orders
LEFT JOIN order_values USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN salt_keys USING (customer_id)
GROUP BY ALL
