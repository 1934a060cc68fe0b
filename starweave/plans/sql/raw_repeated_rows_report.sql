SELECT file_name, date_time, title_path, events, count(*) AS copies
FROM video_log GROUP BY ALL HAVING count(*) > 1
