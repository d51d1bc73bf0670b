SELECT order_id, product_id, quantity FROM shop_order_items
