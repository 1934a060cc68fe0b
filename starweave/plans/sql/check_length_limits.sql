SELECT 'wh_dimplatform' AS table_name, 'platform_type' AS column_name, platform_type AS value, CAST(length(platform_type) AS INTEGER) AS length, 200 AS limit_value, 'characters' AS unit, count(*) AS rows FROM wh_dimplatform WHERE length(platform_type) > 200 GROUP BY platform_type
UNION ALL SELECT 'wh_dimsite', 'site', site, CAST(length(site) AS INTEGER), 200, 'characters', count(*) FROM wh_dimsite WHERE length(site) > 200 GROUP BY site
UNION ALL SELECT 'wh_facttable', 'events', events, CAST(octet_length(encode(events)) AS INTEGER), 150, 'bytes', count(*) FROM wh_facttable WHERE octet_length(encode(events)) > 150 GROUP BY events
UNION ALL SELECT 'video_log', 'date_time', date_time, CAST(octet_length(encode(date_time)) AS INTEGER), 30, 'bytes', count(*) FROM video_log WHERE octet_length(encode(date_time)) > 30 GROUP BY date_time
UNION ALL SELECT 'video_log', 'title_path', title_path, CAST(octet_length(encode(title_path)) AS INTEGER), 200, 'bytes', count(*) FROM video_log WHERE octet_length(encode(title_path)) > 200 GROUP BY title_path
UNION ALL SELECT 'video_log', 'events', events, CAST(octet_length(encode(events)) AS INTEGER), 150, 'bytes', count(*) FROM video_log WHERE octet_length(encode(events)) > 150 GROUP BY events
