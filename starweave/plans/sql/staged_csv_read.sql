WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(date_time, '(Z|[+-]\d{2}:\d{2})$') THEN date_time
                            ELSE date_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS utc
  FROM video_log
),
k AS (
  SELECT *, date_trunc('minute', utc) AS minute,
    split_part(title_path, '|', 1) AS channel,
    CASE WHEN len(string_split(title_path, '|')) <= 5 THEN string_split(title_path, '|')[-1]
         ELSE array_to_string(string_split(title_path, '|')[5:], '|') END AS title
  FROM p WHERE contains(events, '206')
),
l AS (
  SELECT *,
    CASE WHEN contains(channel, 'news') OR contains(channel, 'Web') THEN 'Desktop'
         WHEN contains(channel, 'iPhone') OR contains(channel, 'iPad') OR contains(channel, 'Android') THEN 'Platform'
    END AS platform_type,
    CASE WHEN contains(channel, 'Web') THEN 'App Web' WHEN contains(channel, 'news') THEN 'news'
         ELSE 'Not Applicable' END AS site
  FROM k
),
v AS (SELECT video_title, CAST(dense_rank() OVER (ORDER BY video_title) - 1 AS BIGINT) AS video_skey
      FROM (SELECT DISTINCT title AS video_title FROM l WHERE title IS NOT NULL)),
pl AS (SELECT platform_type, CAST(dense_rank() OVER (ORDER BY platform_type) - 1 AS BIGINT) AS platform_skey
       FROM (SELECT DISTINCT platform_type FROM l WHERE platform_type IS NOT NULL)),
s AS (SELECT site, CAST(dense_rank() OVER (ORDER BY site) - 1 AS BIGINT) AS site_skey FROM (SELECT DISTINCT site FROM l))
SELECT l.minute AS datetime_skey, pl.platform_skey, s.site_skey, v.video_skey, l.events
FROM l LEFT JOIN v ON l.title = v.video_title LEFT JOIN pl ON l.platform_type = pl.platform_type
     LEFT JOIN s ON l.site = s.site
