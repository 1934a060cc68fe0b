SELECT DISTINCT split_part(title_path, '|', 1) AS channel,
       CASE WHEN contains(split_part(title_path, '|', 1), 'news') OR contains(split_part(title_path, '|', 1), 'Web') THEN 'Desktop'
            WHEN contains(split_part(title_path, '|', 1), 'iPhone') OR contains(split_part(title_path, '|', 1), 'iPad')
              OR contains(split_part(title_path, '|', 1), 'Android') THEN 'Platform' END AS platform_type
FROM video_log WHERE title_path IS NOT NULL
