WITH priced AS (SELECT * FROM shop_order_items JOIN shop_products USING (product_id))
SELECT order_id, customer_id, order_date, status, count(product_id) AS lines,
       sum(quantity * unit_price::DECIMAL(20, 2)) AS order_value
FROM shop_orders LEFT JOIN priced USING (order_id)
GROUP BY ALL
