WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT customer_id, region, signup_date, sha256(email || salt) AS email_hash,
       count(order_id) AS orders, sum(length(notes))::BIGINT AS notes_chars, sum(value) AS revenue
FROM shop_customers
LEFT JOIN salt_keys USING (customer_id)
LEFT JOIN shop_orders USING (customer_id)
LEFT JOIN order_values USING (order_id)
GROUP BY ALL
