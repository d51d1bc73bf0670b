WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE status = 'completed')
)
SELECT customer_id, count(order_date) AS order_days, median(gap)::DOUBLE AS median_gap,
       max(gap)::INTEGER AS longest_gap,
       ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INTEGER AS quiet_days
FROM shop_customers LEFT JOIN gaps USING (customer_id)
GROUP BY customer_id
