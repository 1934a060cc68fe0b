WITH c AS (
  SELECT l.lookup_id, f.landed_at <= l.asked_at AS known, f.feed_date, f.received_at, f.product, f.price, f.location
  FROM product_lookups l JOIN product_feed_files f
    ON f.product_id = l.product_id AND f.feed_date <= CAST(l.asked_at AT TIME ZONE 'UTC' AS DATE)
),
n AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY feed_date DESC, received_at DESC NULLS LAST,
    product DESC NULLS LAST, price DESC NULLS LAST, location DESC NULLS LAST) = 1
),
t AS (
  SELECT * FROM c WHERE known QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY feed_date DESC,
    received_at DESC NULLS LAST, product DESC NULLS LAST, price DESC NULLS LAST, location DESC NULLS LAST) = 1
),
v AS (
  SELECT l.lookup_id, l.product_id, arg_max_null(d.price, d.start_date) AS price
  FROM product_lookups l LEFT JOIN product_dim d ON l.product_id = d.product_id
   AND CAST(l.asked_at AT TIME ZONE 'UTC' AS DATE) BETWEEN d.start_date AND d.end_date
  GROUP BY l.lookup_id, l.product_id
),
p AS (
  SELECT v.lookup_id, v.product_id, CASE WHEN t.lookup_id IS NULL THEN v.price ELSE t.price END AS price_then,
    CASE WHEN n.lookup_id IS NULL THEN v.price ELSE n.price END AS price_now,
    t.feed_date AS feed_date_then, n.feed_date AS feed_date_now
  FROM v LEFT JOIN t ON v.lookup_id = t.lookup_id LEFT JOIN n ON v.lookup_id = n.lookup_id
)
SELECT *, price_then IS DISTINCT FROM price_now AS restated FROM p
