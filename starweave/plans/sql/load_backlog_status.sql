WITH s AS (
  SELECT file_path, upper(arg_max_null(folder, (arrived_at, notice_id))) AS table_name,
         arg_max_null(size_bytes, (arrived_at, notice_id)) AS size_bytes
  FROM file_arrivals
  WHERE folder IN ('dimdate', 'dimvideo', 'dimplatform', 'dimsite', 'facttable')
    AND file_path LIKE '%.csv' AND size_bytes > 0
  GROUP BY file_path
),
l AS (SELECT file_path, count(*) FILTER (WHERE status IN ('LOADED', 'PARTIALLY_LOADED')) AS ok, count(*) AS n FROM load_ledger GROUP BY 1),
j AS (SELECT s.*, coalesce(l.ok, 0) > 0 AS loaded, l.n IS NOT NULL AND coalesce(l.ok, 0) = 0 AS failed, l.n IS NULL AS pending
      FROM s LEFT JOIN l USING (file_path))
SELECT table_name, count(*) AS files_seen, count(*) FILTER (WHERE loaded) AS files_loaded,
       count(*) FILTER (WHERE failed) AS files_failed, count(*) FILTER (WHERE pending) AS files_pending,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE pending), 0) AS BIGINT) AS bytes_pending
FROM j GROUP BY table_name
