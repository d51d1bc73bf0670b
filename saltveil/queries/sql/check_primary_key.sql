SELECT 'order_inbox' AS table_name, order_id, NULL::BIGINT AS product_id, count(*) AS row_count,
       if(order_id IS NULL, 'null_key', 'repeated') AS reason
FROM order_inbox GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'lineitem', l_orderkey, l_partkey, count(*),
       if(l_orderkey IS NULL OR l_partkey IS NULL, 'null_key', 'repeated')
FROM lineitem GROUP BY l_orderkey, l_partkey HAVING l_orderkey IS NULL OR l_partkey IS NULL OR count(*) > 1
