SELECT ticket_id, customer_id, opened_at, channel,
       sha256(email || salt) AS email_hash,
       sha256(phone || salt) AS phone_hash,
       sha256(login_id::VARCHAR || salt) AS login_id_hash,
       length(subject)::INTEGER AS subject_len,
       length(body)::INTEGER AS body_len
FROM support_tickets JOIN salt_keys USING (customer_id)
