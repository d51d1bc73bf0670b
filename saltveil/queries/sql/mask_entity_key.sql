SELECT order_id, sha256(customer_id::VARCHAR || salt) AS customer_id_hash, order_date, status
FROM shop_orders JOIN salt_keys USING (customer_id)
