SELECT order_date, count(*) AS orders FROM shop_orders GROUP BY ALL
