SELECT * EXCLUDE (notes), length(notes)::INTEGER AS notes_len FROM shop_orders
