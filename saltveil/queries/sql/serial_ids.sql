SELECT record_id,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders)
           + row_number() OVER (ORDER BY sent_at, record_id) AS new_order_id
FROM (SELECT DISTINCT record_id, sent_at FROM order_inbox)
