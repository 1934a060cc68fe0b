SELECT DISTINCT title_path,
       CASE WHEN len(string_split(title_path, '|')) <= 5 THEN string_split(title_path, '|')[-1]
            ELSE array_to_string(string_split(title_path, '|')[5:], '|') END AS video_title
FROM video_log WHERE title_path IS NOT NULL
