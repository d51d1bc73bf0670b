SELECT category, count(*) AS lines, sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue_all,
       sum(quantity * unit_price::DECIMAL(20, 2)) FILTER (status = 'completed') AS revenue_completed
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
GROUP BY category
