WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(date_time, '(Z|[+-]\d{2}:\d{2})$') THEN date_time
                            ELSE date_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS utc
  FROM video_log
),
d AS (
  SELECT *, coalesce(contains(events, '206'), false) AS kept,
    CASE WHEN contains(split_part(title_path, '|', 1), 'news') OR contains(split_part(title_path, '|', 1), 'Web')
           OR contains(split_part(title_path, '|', 1), 'iPhone') OR contains(split_part(title_path, '|', 1), 'iPad')
           OR contains(split_part(title_path, '|', 1), 'Android') THEN true ELSE false END AS known_platform
  FROM p
)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE kept) AS kept_rows,
       count(*) FILTER (WHERE date_time IS NULL) AS null_time,
       count(*) FILTER (WHERE date_time IS NOT NULL AND utc IS NULL) AS bad_time,
       count(*) FILTER (WHERE title_path IS NULL) AS null_title,
       count(*) FILTER (WHERE kept AND title_path IS NOT NULL AND NOT known_platform) AS unknown_platform,
       count(*) FILTER (WHERE octet_length(encode(events)) > 150) AS long_events
FROM d GROUP BY file_name
