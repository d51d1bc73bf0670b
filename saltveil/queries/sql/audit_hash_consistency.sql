WITH compared AS (
    SELECT DISTINCT ticket_id, customer_id, sha256(t.email || salt) AS ticket_hash,
           t.email IS DISTINCT FROM c.email AS differs
    FROM support_tickets t JOIN shop_customers c USING (customer_id) JOIN salt_keys USING (customer_id)
)
SELECT customer_id, count(*) AS tickets, count(*) FILTER (differs) AS mismatched_tickets,
       count(DISTINCT ticket_hash) FILTER (differs) AS other_hashes
FROM compared GROUP BY customer_id HAVING mismatched_tickets > 0
