SELECT shop_customers.name, sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
GROUP BY ALL ORDER BY revenue DESC, shop_customers.name LIMIT 5
