WITH last_changes AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT customer_id, region, signup_date, email,
           if(customer_id IN (SELECT customer_id FROM shop_customers), 'updated', 'inserted') AS merge_action
    FROM last_changes WHERE op <> 'delete'
    UNION ALL
    SELECT customer_id, region, signup_date, email, 'kept'
    FROM shop_customers ANTI JOIN last_changes USING (customer_id)
)
SELECT customer_id, region, signup_date, sha256(email || salt) AS email_hash, merge_action
FROM merged LEFT JOIN salt_keys USING (customer_id)
