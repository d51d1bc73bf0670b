WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001'
                THEN try_cast(trim(order_date) AS DATE) END AS day
    FROM order_inbox
)
SELECT sent_at::DATE AS sent_day, count(*) AS records,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL) AS incomplete,
       count(order_date) - count(day) AS bad_dates,
       count(*) FILTER (status NOT IN ('completed', 'refunded', 'pending')) AS bad_statuses
FROM records GROUP BY ALL
