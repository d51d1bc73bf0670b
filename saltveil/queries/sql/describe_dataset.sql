WITH measured (table_name, row_count, names, types, filled) AS (
    SELECT 'shop_customers', count(*),
           ['customer_id', 'name', 'email', 'region', 'signup_date', 'phone'],
           ['bigint', 'string', 'string', 'string', 'date', 'string'],
           [count(customer_id), count(name), count(email), count(region), count(signup_date), count(phone)]
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', count(*),
           ['product_id', 'name', 'category', 'unit_price'],
           ['bigint', 'string', 'string', 'decimal(10,2)'],
           [count(product_id), count(name), count(category), count(unit_price)]
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders', count(*),
           ['order_id', 'customer_id', 'order_date', 'status', 'notes'],
           ['bigint', 'bigint', 'date', 'string', 'string'],
           [count(order_id), count(customer_id), count(order_date), count(status), count(notes)]
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', count(*),
           ['order_id', 'product_id', 'quantity'],
           ['bigint', 'bigint', 'int'],
           [count(order_id), count(product_id), count(quantity)]
    FROM shop_order_items
), described AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal_position,
           unnest(types) AS data_type, row_count, row_count - unnest(filled) AS null_count
    FROM measured
), parents (table_name, column_name, parent_table) AS (
    VALUES ('shop_orders', 'customer_id', 'shop_customers'),
           ('shop_order_items', 'order_id', 'shop_orders'),
           ('shop_order_items', 'product_id', 'shop_products')
)
SELECT table_name, column_name, ordinal_position, data_type,
       ordinal_position = 1 OR column_name = 'product_id' AS is_key, parent_table, row_count, null_count
FROM described LEFT JOIN parents USING (table_name, column_name)
