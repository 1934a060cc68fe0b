SELECT l.lookup_id, l.product_id,
       arg_max_null(d.product_skey, d.start_date) AS product_skey, arg_max_null(d.price, d.start_date) AS price,
       arg_max_null(d.location, d.start_date) AS location
FROM product_lookups l LEFT JOIN product_dim d
  ON l.product_id = d.product_id
 AND CAST(l.asked_at AT TIME ZONE 'UTC' AS DATE) BETWEEN d.start_date AND d.end_date
GROUP BY l.lookup_id, l.product_id
