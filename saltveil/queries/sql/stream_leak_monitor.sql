WITH cells AS (
    SELECT ticket_id, unnest(['channel', 'order_ref', 'requester_hash']) AS column_name,
           unnest([channel, order_ref, requester_hash]) AS value
    FROM support_tickets
), contacts AS (
    SELECT customer_id, unnest(['name', 'email', 'phone']) AS value_kind, unnest([name, email, phone]) AS value
    FROM shop_customers
)
SELECT ticket_id, column_name, value_kind, count(DISTINCT customer_id) AS matching_customers
FROM cells JOIN contacts USING (value) WHERE value <> '' GROUP BY ALL
