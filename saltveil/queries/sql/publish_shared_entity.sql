WITH referrals AS (
    SELECT * FROM member_referrals
    WHERE referrer_id IN (SELECT customer_id FROM salt_keys UNION SELECT customer_id FROM shop_customers)
)
SELECT customer_id, region, sha256(customer_id::VARCHAR || salt) AS person_hash,
       (SELECT count(*) FROM billing_invoices WHERE buyer_id = c.customer_id) AS invoices,
       (SELECT sum(amount) FROM billing_invoices WHERE buyer_id = c.customer_id) AS billed,
       (SELECT count(*) FROM referrals WHERE referrer_id = c.customer_id) AS referrals_made,
       (SELECT count(*) FROM referrals WHERE referred_id = c.customer_id) AS referrals_received
FROM shop_customers c LEFT JOIN salt_keys USING (customer_id)
