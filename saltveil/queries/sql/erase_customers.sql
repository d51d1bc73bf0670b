WITH last_changes AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), erased AS (
    SELECT customer_id, customer_id IN (SELECT customer_id FROM salt_keys) AS salted
    FROM last_changes WHERE op = 'delete'
)
SELECT customer_id, salted AS salt_removed,
       salted AND customer_id IN (SELECT customer_id FROM shop_customers) AS customer_removed,
       (SELECT count(*) FROM support_tickets t WHERE t.customer_id = e.customer_id AND salted) AS tickets_removed,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = e.customer_id) AS orders_left
FROM erased e
