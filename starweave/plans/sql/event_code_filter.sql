SELECT file_name, date_time, title_path, events FROM video_log WHERE contains(events, '206')
