SELECT * FROM product_dim WHERE start_date <= DATE '2025-06-30' AND end_date >= DATE '2025-06-30'
