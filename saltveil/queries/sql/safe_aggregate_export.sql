WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, region, category,
           count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
           sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT order_month, region, category, false AS withheld, customers, orders, revenue FROM sales WHERE customers >= 5
UNION ALL
SELECT order_month, region, category, true, NULL, NULL, NULL FROM sales WHERE customers < 5
