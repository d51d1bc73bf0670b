SELECT customer_id, sha256(email || salt) AS email_hash, sha256(phone || salt) AS phone_hash
FROM shop_customers JOIN salt_keys USING (customer_id)
