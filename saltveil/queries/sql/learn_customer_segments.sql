SELECT customer_id, count(DISTINCT order_id) AS orders, sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue,
       (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
WHERE status = 'completed'
GROUP BY customer_id
