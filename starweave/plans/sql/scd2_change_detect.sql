WITH f AS (
  SELECT product_id, arg_max_null(product, (received_at, product, price, location)) AS p,
         arg_max_null(price, (received_at, product, price, location)) AS pr,
         arg_max_null(location, (received_at, product, price, location)) AS l
  FROM product_feed WHERE feed_date = DATE '2026-03-02' GROUP BY 1
),
o AS (
  SELECT product_id, arg_max_null(product, start_date) AS p, arg_max_null(price, start_date) AS pr, arg_max_null(location, start_date) AS l
  FROM product_dim WHERE current_flag = 'Y' GROUP BY 1
)
SELECT f.product_id,
       CASE WHEN o.product_id IS NULL THEN 'new'
            WHEN f.p IS NOT DISTINCT FROM o.p AND CAST(f.pr AS VARCHAR) IS NOT DISTINCT FROM CAST(o.pr AS VARCHAR)
                 AND f.l IS NOT DISTINCT FROM o.l THEN 'unchanged'
            ELSE 'changed' END AS change
FROM f LEFT JOIN o USING (product_id)
