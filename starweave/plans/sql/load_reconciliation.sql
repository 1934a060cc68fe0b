WITH s AS (
  SELECT file_path, upper(arg_max_null(folder, (arrived_at, notice_id))) AS table_name,
         arg_max_null(size_bytes, (arrived_at, notice_id)) AS size_bytes
  FROM file_arrivals
  WHERE folder IN ('dimdate', 'dimvideo', 'dimplatform', 'dimsite', 'facttable')
    AND file_path LIKE '%.csv' AND size_bytes > 0
  GROUP BY file_path
),
l AS (
  SELECT file_path, count(*) AS loads,
         count(*) FILTER (WHERE status IN ('LOADED', 'PARTIALLY_LOADED')) AS appending_loads,
         max(rows_parsed) AS rows_parsed,
         coalesce(sum(rows_loaded) FILTER (WHERE status IN ('LOADED', 'PARTIALLY_LOADED')), 0) AS rows_appended
  FROM load_ledger GROUP BY file_path
)
SELECT s.file_path, s.table_name, s.size_bytes, coalesce(l.loads, 0) AS loads,
       coalesce(l.appending_loads, 0) AS appending_loads, l.rows_parsed,
       coalesce(l.rows_appended, 0) AS rows_appended,
       CASE WHEN coalesce(l.loads, 0) = 0 THEN 'pending'
            WHEN l.appending_loads = 0 THEN 'failed'
            WHEN l.appending_loads > 1 THEN 'duplicated'
            WHEN l.rows_appended < l.rows_parsed THEN 'partial'
            ELSE 'loaded' END AS outcome
FROM s LEFT JOIN l USING (file_path)
