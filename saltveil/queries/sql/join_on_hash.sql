WITH tickets AS (
    SELECT DISTINCT ticket_id, channel, sha256(email || salt) AS email_hash
    FROM support_tickets JOIN salt_keys USING (customer_id)
), customers AS (
    SELECT customer_id, region, sha256(email || salt) AS email_hash
    FROM shop_customers JOIN salt_keys USING (customer_id)
)
SELECT ticket_id, customer_id, email_hash, channel, region FROM tickets JOIN customers USING (email_hash)
