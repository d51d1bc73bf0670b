WITH relations (child_table, parent_table, child_rows) AS (
    SELECT 'shop_orders', 'shop_customers', count(*) FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'shop_orders', count(*) FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', 'shop_products', count(*) FROM shop_order_items
), parents (parent_table, children) AS (
    SELECT 'shop_customers', count(order_id)
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'shop_orders', count(product_id)
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id) GROUP BY order_id
    UNION ALL
    SELECT 'shop_products', count(order_id)
    FROM shop_products LEFT JOIN shop_order_items USING (product_id) GROUP BY product_id
)
SELECT child_table, parent_table, count(children) AS parent_rows, child_rows,
       (child_rows - coalesce(sum(children), 0))::BIGINT AS orphan_rows,
       count(*) FILTER (children = 0) AS childless_parents, max(children) AS max_children,
       avg(children) AS mean_children
FROM relations LEFT JOIN parents USING (parent_table)
GROUP BY child_table, parent_table, child_rows
