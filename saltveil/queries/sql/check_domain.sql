SELECT order_id, status FROM shop_orders WHERE status NOT IN ('completed', 'refunded', 'pending')
