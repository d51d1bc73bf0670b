SELECT product_id, name, category, unit_price FROM shop_products
