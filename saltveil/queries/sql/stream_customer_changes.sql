WITH last_changes AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_id, change_id AS last_change_id, false AS deleted, region, signup_date,
       sha256(email || salt) AS email_hash
FROM last_changes LEFT JOIN salt_keys USING (customer_id) WHERE op <> 'delete'
UNION ALL
SELECT customer_id, change_id, true, NULL, NULL, NULL FROM last_changes WHERE op = 'delete'
