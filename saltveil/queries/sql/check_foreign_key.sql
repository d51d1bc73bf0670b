WITH dangling (relation, missing_id) AS (
    SELECT 'order_customer', customer_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'item_order', order_id FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'item_product', product_id FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'customer_salt', customer_id FROM shop_customers ANTI JOIN salt_keys USING (customer_id)
    UNION ALL SELECT 'inbox_customer', customer_id FROM order_inbox ANTI JOIN shop_customers USING (customer_id)
)
SELECT relation, missing_id, count(*) AS child_rows FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
