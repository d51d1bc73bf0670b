WITH records AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001'
                THEN try_cast(trim(order_date) AS DATE) END AS day
    FROM order_inbox
), winners AS (
    SELECT * FROM records
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, record_id DESC) = 1
)
SELECT order_id, customer_id, day AS order_date, status, length(notes)::INTEGER AS notes_len,
       if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS merge_action
FROM winners
UNION ALL
SELECT * EXCLUDE (notes), length(notes)::INTEGER, 'kept' FROM shop_orders ANTI JOIN winners USING (order_id)
