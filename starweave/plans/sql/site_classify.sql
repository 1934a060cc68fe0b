SELECT DISTINCT split_part(title_path, '|', 1) AS channel,
       CASE WHEN contains(split_part(title_path, '|', 1), 'Web') THEN 'App Web'
            WHEN contains(split_part(title_path, '|', 1), 'news') THEN 'news' ELSE 'Not Applicable' END AS site
FROM video_log WHERE title_path IS NOT NULL
