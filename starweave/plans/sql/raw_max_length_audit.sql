SELECT 'file_name' AS column_name, CAST(max(length(file_name)) AS INTEGER) AS max_length, CAST(max(octet_length(encode(file_name))) AS INTEGER) AS max_bytes FROM video_log
UNION ALL SELECT 'date_time', CAST(max(length(date_time)) AS INTEGER), CAST(max(octet_length(encode(date_time))) AS INTEGER) FROM video_log
UNION ALL SELECT 'title_path', CAST(max(length(title_path)) AS INTEGER), CAST(max(octet_length(encode(title_path))) AS INTEGER) FROM video_log
UNION ALL SELECT 'events', CAST(max(length(events)) AS INTEGER), CAST(max(octet_length(encode(events))) AS INTEGER) FROM video_log
