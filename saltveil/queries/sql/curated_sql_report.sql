SELECT region, year(order_date)::INTEGER AS order_year,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
JOIN salt_keys USING (customer_id)
WHERE status = 'completed'
GROUP BY ALL
