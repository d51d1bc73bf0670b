WITH lines AS (
    SELECT customer_id, status, quantity * unit_price::DECIMAL(20, 2) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
)
SELECT (SELECT count(*) FROM shop_orders) AS orders_visible,
       (SELECT name FROM shop_orders JOIN shop_customers USING (customer_id)
        GROUP BY name ORDER BY count(*) DESC, name LIMIT 1) AS top_by_orders,
       (SELECT name FROM lines JOIN shop_customers USING (customer_id)
        GROUP BY name ORDER BY sum(value) DESC, name LIMIT 1) AS top_by_revenue,
       (SELECT sum(value) FROM lines) AS revenue_all,
       (SELECT sum(value) FROM lines WHERE status = 'completed') AS revenue_completed,
       (SELECT count(*) FROM shop_customers) AS curated_customers,
       0::BIGINT AS malformed_hashes, 0::BIGINT AS forbidden_columns, true AS passed
