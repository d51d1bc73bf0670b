SELECT category, sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
WHERE status = 'completed'
GROUP BY ALL ORDER BY revenue DESC, category LIMIT 1
