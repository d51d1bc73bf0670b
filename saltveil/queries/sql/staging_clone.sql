WITH known_lines AS (SELECT * FROM shop_order_items SEMI JOIN shop_products USING (product_id))
SELECT customer_id, count(DISTINCT order_id) AS orders, count(product_id) AS lines,
       count(DISTINCT product_id) AS products
FROM shop_customers
LEFT JOIN shop_orders USING (customer_id)
LEFT JOIN known_lines USING (order_id)
WHERE sha256(customer_id::VARCHAR)[1] IN ('0', '1')
GROUP BY customer_id
