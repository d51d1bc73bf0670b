SELECT customer_id, sha256(email || salt) AS email_hash
FROM shop_customers JOIN salt_keys USING (customer_id) WHERE customer_id = 1
