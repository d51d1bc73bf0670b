WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
), totals AS (
    SELECT customer_id, count(*) AS orders, sum(value) AS revenue_all,
           sum(value) FILTER (status = 'completed') AS revenue_completed
    FROM shop_customers JOIN shop_orders USING (customer_id) LEFT JOIN order_values USING (order_id)
    GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY orders DESC) AS orders_rank,
       if(revenue_all IS NULL, NULL, rank() OVER (ORDER BY revenue_all DESC NULLS LAST)) AS revenue_rank,
       if(revenue_completed IS NULL, NULL, rank() OVER (ORDER BY revenue_completed DESC NULLS LAST)) AS completed_rank
FROM totals
