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
)
SELECT CAST(minute AS DATE) AS day, site, count(DISTINCT title) AS distinct_titles
FROM l WHERE minute IS NOT NULL AND title IS NOT NULL GROUP BY ALL
