WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status = 'completed'
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (a.support::DOUBLE * b.support) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 3
