SELECT order_id, product_id, quantity, (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(38, 2) AS line_value
FROM shop_order_items JOIN shop_products USING (product_id)
