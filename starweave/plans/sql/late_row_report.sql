WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(date_time, '(Z|[+-]\d{2}:\d{2})$') THEN date_time
                            ELSE date_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS utc
  FROM video_log
),
a AS (SELECT file_path, min(arrived_at) AS arrived FROM file_arrivals WHERE folder = 'raw' GROUP BY file_path),
j AS (SELECT file_name, epoch_us(arrived) - epoch_us(utc AT TIME ZONE 'UTC') AS lag_us
      FROM p JOIN a ON p.file_name = a.file_path WHERE utc IS NOT NULL)
SELECT file_name, count(*) AS late_rows, CAST(max(floor(lag_us / 60000000)) AS BIGINT) AS max_late_minutes
FROM j WHERE lag_us > 3600000000 GROUP BY file_name
