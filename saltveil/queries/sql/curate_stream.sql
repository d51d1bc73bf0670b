SELECT ticket_id, customer_id, opened_at, channel, length(body)::INTEGER AS body_len,
       sha256(email || salt) AS email_hash
FROM support_tickets LEFT JOIN salt_keys USING (customer_id)
WHERE customer_id IS NOT NULL
