SELECT split_part(title_path, '|', 1) AS channel, count(*) AS rows FROM video_log GROUP BY 1
