SELECT customer_id, 'missing' AS finding FROM shop_customers ANTI JOIN salt_keys USING (customer_id)
UNION ALL SELECT customer_id, 'orphaned' FROM salt_keys ANTI JOIN shop_customers USING (customer_id)
UNION ALL SELECT customer_id, 'malformed' FROM salt_keys WHERE NOT regexp_full_match(salt, '[0-9a-f]{32}')
UNION ALL SELECT customer_id, 'shared' FROM salt_keys QUALIFY count(*) OVER (PARTITION BY salt) > 1
