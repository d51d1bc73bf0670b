SELECT ticket_id, count(*) AS matching_customers,
       coalesce(bool_or(t.customer_id = c.customer_id), false) AS own_customer
FROM (SELECT DISTINCT * FROM support_tickets) t
JOIN shop_customers c ON sha256(c.email) = translate(requester_hash, 'ABCDEF', 'abcdef')
WHERE c.email <> ''
GROUP BY ticket_id
