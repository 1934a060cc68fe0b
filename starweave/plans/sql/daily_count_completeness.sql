WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(date_time, '(Z|[+-]\d{2}:\d{2})$') THEN date_time
                            ELSE date_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS utc
  FROM video_log
),
a AS (
  SELECT file_path, CAST(min(arrived_at) AT TIME ZONE 'UTC' AS DATE) AS arrival_date
  FROM file_arrivals WHERE folder = 'raw' GROUP BY file_path
),
c AS (
  SELECT CAST(utc AS DATE) AS day, CAST(arrival_date - CAST(utc AS DATE) AS INT) AS days_after, count(*) AS event_count
  FROM p JOIN a ON p.file_name = a.file_path WHERE contains(events, '206') AND utc IS NOT NULL GROUP BY ALL
)
SELECT day, days_after, event_count,
  sum(event_count) OVER (PARTITION BY day ORDER BY days_after) / sum(event_count) OVER (PARTITION BY day) AS complete_share
FROM c
