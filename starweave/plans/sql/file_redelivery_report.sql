SELECT file_path, arg_min_null(folder, (arrived_at, notice_id)) AS folder, count(*) AS notices, min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen, count(DISTINCT size_bytes) AS sizes
FROM file_arrivals GROUP BY file_path HAVING count(*) > 1
