WITH o AS (
  SELECT product_id, arg_max_null(product_skey, start_date) AS product_skey, arg_max_null(product, start_date) AS product,
         arg_max_null(price, start_date) AS price, arg_max_null(location, start_date) AS location
  FROM product_dim WHERE current_flag = 'Y' GROUP BY 1
),
f AS (
  SELECT product_id, arg_max_null(product, (feed_date, received_at, product, price, location)) AS product,
         arg_max_null(price, (feed_date, received_at, product, price, location)) AS price,
         arg_max_null(location, (feed_date, received_at, product, price, location)) AS location
  FROM product_feed GROUP BY 1
),
n AS (
  SELECT f.*, (SELECT max(product_skey) FROM product_dim) + row_number() OVER (ORDER BY f.product_id) AS product_skey
  FROM f WHERE f.product_id NOT IN (SELECT product_id FROM o)
)
SELECT o.product_skey, o.product_id,
       CASE WHEN f.product_id IS NULL THEN o.product ELSE f.product END AS product,
       CASE WHEN f.product_id IS NULL THEN o.price ELSE f.price END AS price,
       CASE WHEN f.product_id IS NULL THEN o.location ELSE f.location END AS location
FROM o LEFT JOIN f USING (product_id)
UNION ALL SELECT product_skey, product_id, product, price, location FROM n
