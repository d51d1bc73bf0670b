WITH guests AS (
    SELECT DISTINCT ticket_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM support_tickets WHERE customer_id IS NULL
), owners AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM shop_customers WHERE trim(email, ' ') <> ''
), matched AS (
    SELECT ticket_id, count(customer_id) AS candidates,
           CASE WHEN count(customer_id) = 1 THEN min(customer_id) END AS customer_id
    FROM guests LEFT JOIN owners USING (address) GROUP BY ticket_id
)
SELECT ticket_id, candidates, customer_id, sha256(email || salt) AS email_hash
FROM matched LEFT JOIN shop_customers USING (customer_id) LEFT JOIN salt_keys USING (customer_id)
