SELECT * FROM product_dim WHERE start_date <= DATE '2025-03-31' AND end_date >= DATE '2025-01-01'
