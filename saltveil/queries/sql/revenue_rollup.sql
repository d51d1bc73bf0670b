SELECT ['region_category', 'region', 'category', 'total'][grouping(region, category) + 1] AS grain,
       region, category, sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
WHERE status = 'completed'
GROUP BY CUBE (region, category) HAVING count(*) > 0
