WITH salts AS (
    SELECT *, NOT regexp_full_match(salt, '[0-9a-f]{32}') OR count(*) OVER (PARTITION BY salt) > 1 AS rotated
    FROM salt_keys
)
SELECT customer_id, rotated, sha256(email || salt) AS old_hash FROM shop_customers JOIN salts USING (customer_id)
