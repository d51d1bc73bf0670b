WITH sales AS (
    SELECT category, product_id, name, sum(quantity)::BIGINT AS units,
           sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue
    FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, name, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0)::DOUBLE AS revenue_share
FROM sales QUALIFY place <= 3
