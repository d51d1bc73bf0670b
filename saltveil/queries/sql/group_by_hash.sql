SELECT sha256(email || salt) AS email_hash, count(*) AS tickets,
       min(opened_at)::DATE AS first_day, max(opened_at)::DATE AS last_day, sum(length(body))::BIGINT AS body_chars
FROM (SELECT DISTINCT * FROM support_tickets) JOIN salt_keys USING (customer_id)
WHERE email IS NOT NULL
GROUP BY ALL
