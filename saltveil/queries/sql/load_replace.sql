WITH kept_orders AS (
    SELECT * FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
), kept_items AS (
    SELECT * FROM shop_order_items SEMI JOIN kept_orders USING (order_id) SEMI JOIN shop_products USING (product_id)
), counts (table_name, rows_read, rows_stored) AS (
    SELECT 'customers', count(*), count(*) FROM shop_customers
    UNION ALL SELECT 'products', count(*), count(*) FROM shop_products
    UNION ALL SELECT 'orders', count(*), (SELECT count(*) FROM kept_orders) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*), (SELECT count(*) FROM kept_items) FROM shop_order_items
)
SELECT *, rows_read - rows_stored AS rows_set_aside FROM counts
