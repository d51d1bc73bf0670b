WITH RECURSIVE records AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001'
                THEN try_cast(trim(order_date) AS DATE) END AS day
    FROM order_inbox
), batches AS MATERIALIZED (
    SELECT batch_id, count(*) AS records,
           CASE
               WHEN bool_or(r.order_id IS NULL OR r.status IS NULL OR day IS NULL OR c.customer_id IS NULL)
                   THEN 'invalid'
               WHEN count(DISTINCT r.order_id) < count(*) THEN 'repeated_key'
               WHEN count(o.order_id) > 0 THEN 'key_conflict'
           END AS fault
    FROM records r
    LEFT JOIN shop_customers c ON c.customer_id = r.customer_id
    LEFT JOIN shop_orders o ON o.order_id = r.order_id
    GROUP BY batch_id
), contested AS (
    SELECT batch_id, order_id FROM records JOIN batches USING (batch_id)
    WHERE fault IS NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) > 1
), queue AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY batch_id) AS turn, batch_id, list(order_id) AS ids
    FROM contested GROUP BY batch_id
), applied (turn, batch_id, conflict, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::BIGINT[]
    UNION ALL
    SELECT q.turn, q.batch_id, list_has_any(taken, ids), if(list_has_any(taken, ids), taken, taken || ids)
    FROM applied a JOIN queue q ON q.turn = a.turn + 1
)
SELECT batch_id, records, coalesce(fault, if(conflict, 'key_conflict', 'loaded')) AS outcome,
       if(outcome = 'loaded', records, 0) AS rows_added
FROM batches LEFT JOIN applied USING (batch_id)
