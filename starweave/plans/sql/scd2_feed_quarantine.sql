WITH w AS (
  SELECT feed_date, product_id,
         arg_max_null(product, (received_at, product, price, location)) AS wp,
         arg_max_null(price, (received_at, product, price, location)) AS wpr,
         arg_max_null(location, (received_at, product, price, location)) AS wl
  FROM product_feed GROUP BY 1, 2
)
SELECT f.* FROM product_feed f JOIN w USING (feed_date, product_id)
WHERE f.product IS DISTINCT FROM w.wp OR CAST(f.price AS VARCHAR) IS DISTINCT FROM CAST(w.wpr AS VARCHAR) OR f.location IS DISTINCT FROM w.wl
