WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(date_time, '(Z|[+-]\d{2}:\d{2})$') THEN date_time
                            ELSE date_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS utc
  FROM video_log
)
SELECT date_trunc('hour', utc) AS hour, split_part(title_path, '|', 1) AS channel, count(*) AS rows
FROM p WHERE utc IS NOT NULL GROUP BY ALL
