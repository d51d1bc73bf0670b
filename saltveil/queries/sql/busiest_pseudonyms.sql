SELECT sha256(email || salt) AS email_hash, count(*) AS orders
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN salt_keys USING (customer_id)
GROUP BY ALL ORDER BY orders DESC, email_hash LIMIT 5
