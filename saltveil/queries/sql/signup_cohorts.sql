WITH order_values AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT date_trunc('month', signup_date)::DATE AS cohort_month, date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, sum(value) AS revenue
FROM shop_customers JOIN shop_orders USING (customer_id) LEFT JOIN order_values USING (order_id)
GROUP BY ALL
