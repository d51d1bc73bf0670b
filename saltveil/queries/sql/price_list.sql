SELECT product_id, name AS product_name, category, (unit_price * 100)::BIGINT AS price_cents FROM shop_products
