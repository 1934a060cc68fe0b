SELECT * FROM product_dim WHERE current_flag = 'Y'
