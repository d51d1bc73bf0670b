SELECT count(*) AS orders_visible FROM shop_orders
