SELECT order_id, product_id, customer_id, sha256(email || salt) AS email_hash, region, order_date, status,
       category, quantity, unit_price, (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(38, 2) AS line_value
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
JOIN salt_keys USING (customer_id)
