SELECT DISTINCT title_path, string_split(title_path, '|') AS segments,
       CAST(len(string_split(title_path, '|')) AS INTEGER) AS segment_count
FROM video_log WHERE title_path IS NOT NULL
