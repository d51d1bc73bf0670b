WITH sensitive (value) AS (
    SELECT unnest([name, email, phone]) FROM shop_customers
    UNION SELECT notes FROM shop_orders
    UNION SELECT salt FROM salt_keys
), audited (table_name, column_name) AS (
    VALUES ('shop_customers', 'region'), ('shop_orders', 'status'),
           ('shop_products', 'name'), ('shop_products', 'category'),
           ('support_tickets', 'channel'), ('support_tickets', 'order_ref'), ('support_tickets', 'requester_hash')
), kept (column_name, cell) AS (
    SELECT 'region', region FROM shop_customers
    UNION ALL SELECT 'status', status FROM shop_orders
    UNION ALL SELECT unnest(['name', 'category']), unnest([name, category]) FROM shop_products
    UNION ALL SELECT unnest(['channel', 'order_ref', 'requester_hash']), unnest([channel, order_ref, requester_hash])
              FROM support_tickets
)
SELECT table_name, column_name, count(cell) AS cells, count(value) AS leaked_cells,
       count(DISTINCT value) AS leaked_values
FROM audited LEFT JOIN kept USING (column_name) LEFT JOIN sensitive ON cell = value AND value <> ''
GROUP BY ALL
