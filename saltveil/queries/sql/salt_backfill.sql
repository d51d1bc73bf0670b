SELECT customer_id, salt AS kept_salt, salt IS NULL AS is_new
FROM shop_customers FULL JOIN salt_keys USING (customer_id)
