WITH RECURSIVE contacts (customer_id, kind, value) AS (
    SELECT customer_id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM shop_customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM shop_customers
), ties AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, value) AS b FROM contacts WHERE value <> ''
), links AS MATERIALIZED (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
), grouped AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
