SELECT * EXCLUDE (notes), length(notes)::INTEGER AS notes_len
FROM shop_orders WHERE year(order_date) = 2025 AND month(order_date) = 5
