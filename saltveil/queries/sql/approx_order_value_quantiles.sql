SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_id) AS orders
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
