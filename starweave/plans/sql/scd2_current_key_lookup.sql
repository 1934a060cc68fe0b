SELECT l.lookup_id, l.product_id, arg_max_null(d.product_skey, d.start_date) AS product_skey
FROM product_lookups l LEFT JOIN product_dim d ON l.product_id = d.product_id AND d.current_flag = 'Y'
GROUP BY l.lookup_id, l.product_id
