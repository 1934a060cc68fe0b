SELECT file_path, arg_max_null(folder, (arrived_at, notice_id)) AS folder, arg_max_null(size_bytes, (arrived_at, notice_id)) AS size_bytes,
       max(arrived_at) AS last_seen
FROM file_arrivals WHERE regexp_full_match(file_path, '.*\.csv') GROUP BY file_path
