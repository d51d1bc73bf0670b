WITH searches AS (
    SELECT order_id, customer_id, notes, unnest(['name', 'email', 'phone']) AS kind,
           unnest([name, email, phone]) AS value
    FROM shop_orders JOIN shop_customers USING (customer_id)
)
SELECT order_id, customer_id,
       bool_or(kind = 'name') AS has_name, bool_or(kind = 'email') AS has_email, bool_or(kind = 'phone') AS has_phone
FROM searches
WHERE trim(value, ' ') <> '' AND contains(
    translate(notes, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
GROUP BY ALL
