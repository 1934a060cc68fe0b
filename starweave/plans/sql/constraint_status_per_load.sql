WITH d AS (SELECT unnest(['video', 'platform', 'site']) AS dimension),
m AS (SELECT load_no, dimension, skey FROM wh_member_loads WHERE dimension IN ('video', 'platform', 'site')),
l AS (SELECT load_no FROM wh_fact_loads UNION SELECT load_no FROM m),
f AS (
  SELECT load_no, 'video' AS dimension, video_skey AS skey FROM wh_fact_loads UNION ALL
  SELECT load_no, 'platform', platform_skey FROM wh_fact_loads UNION ALL
  SELECT load_no, 'site', site_skey FROM wh_fact_loads
),
held AS (
  SELECT l.load_no, m.dimension, m.skey, count(*) AS n FROM l JOIN m ON m.load_no <= l.load_no GROUP BY ALL
),
facts AS (
  SELECT l.load_no, f.dimension, f.skey, count(*) AS n FROM l JOIN f ON f.load_no <= l.load_no
  WHERE f.skey IS NOT NULL GROUP BY ALL
),
r AS (SELECT load_no, dimension, sum(n) AS n FROM held WHERE n > 1 GROUP BY ALL),
o AS (SELECT load_no, dimension, sum(n) AS n FROM facts ANTI JOIN held USING (load_no, dimension, skey) GROUP BY ALL)
SELECT l.load_no, d.dimension, CAST(coalesce(r.n, 0) AS BIGINT) AS repeated_key_rows, CAST(coalesce(o.n, 0) AS BIGINT) AS orphan_facts
FROM l CROSS JOIN d LEFT JOIN r USING (load_no, dimension) LEFT JOIN o USING (load_no, dimension)
