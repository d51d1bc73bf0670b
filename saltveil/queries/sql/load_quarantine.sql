WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001'
                THEN try_cast(trim(order_date) AS DATE) END AS day
    FROM order_inbox
), judged AS (
    SELECT record_id, order_id,
           CASE
               WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
                   THEN 'missing_value'
               WHEN day IS NULL THEN 'bad_date'
               WHEN status NOT IN ('completed', 'refunded', 'pending') THEN 'bad_status'
               WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
               WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'already_stored'
           END AS fault
    FROM records
)
SELECT record_id, order_id,
       coalesce(
           fault,
           if(row_number() OVER (PARTITION BY order_id, fault ORDER BY record_id) = 1, 'inserted', 'repeated_key')
       ) AS outcome
FROM judged
