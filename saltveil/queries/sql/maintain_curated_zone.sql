WITH last_changes AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), latest AS (
    SELECT customer_id, region, signup_date, email FROM shop_customers ANTI JOIN last_changes USING (customer_id)
    UNION ALL
    SELECT customer_id, region, signup_date, email FROM last_changes WHERE op <> 'delete'
), salts AS (
    SELECT *, regexp_full_match(salt, '[0-9a-f]{32}') AND count(*) OVER (PARTITION BY salt) = 1 AS sound FROM salt_keys
)
SELECT customer_id, region, signup_date,
       CASE WHEN sound THEN 'kept' WHEN NOT sound THEN 'rotated' ELSE 'new' END AS salt_state,
       if(sound, sha256(email || salt), NULL) AS email_hash
FROM latest LEFT JOIN salts USING (customer_id)
