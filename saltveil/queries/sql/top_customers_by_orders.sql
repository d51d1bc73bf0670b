SELECT name, count(order_id) AS orders
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL ORDER BY orders DESC, name LIMIT 5
