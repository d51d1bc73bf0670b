SELECT customer_id FROM shop_customers
