WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001'
                THEN try_cast(trim(order_date) AS DATE) END AS day
    FROM order_inbox
)
SELECT record_id, order_id, customer_id, day AS order_date, status, notes,
       records.order_date IS NOT NULL AND day IS NULL AS date_error
FROM records
