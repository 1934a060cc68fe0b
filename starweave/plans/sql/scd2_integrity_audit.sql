WITH m AS (
  SELECT product_id, count(*) FILTER (WHERE current_flag = 'Y') AS open_versions,
         count(*) FILTER (WHERE end_date < start_date) AS bad_ranges,
         count(*) FILTER (WHERE (current_flag = 'Y' AND end_date <> DATE '9999-12-31') OR (current_flag = 'N' AND end_date = DATE '9999-12-31')) AS flag_mismatches
  FROM product_dim GROUP BY 1
),
o AS (
  SELECT a.product_id, count(*) AS overlaps FROM product_dim a JOIN product_dim b
    ON a.product_id = b.product_id AND a.product_skey < b.product_skey
   AND a.start_date <= b.end_date AND b.start_date <= a.end_date
   AND a.start_date <= a.end_date AND b.start_date <= b.end_date
  GROUP BY 1
)
SELECT m.product_id, m.open_versions, coalesce(o.overlaps, 0) AS overlaps, m.bad_ranges, m.flag_mismatches
FROM m LEFT JOIN o USING (product_id)
WHERE m.open_versions <> 1 OR coalesce(o.overlaps, 0) > 0 OR m.bad_ranges > 0 OR m.flag_mismatches > 0
