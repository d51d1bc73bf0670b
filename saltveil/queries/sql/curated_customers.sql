SELECT customer_id, region, signup_date, sha256(email || salt) AS email_hash
FROM shop_customers JOIN salt_keys USING (customer_id)
