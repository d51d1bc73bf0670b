SELECT order_id, status = 'refunded' AS refunded
FROM shop_orders WHERE status IN ('completed', 'refunded') AND order_date >= DATE '2025-07-01'
