WITH s AS (SELECT DISTINCT title_path, string_split(title_path, '|') AS p FROM video_log WHERE title_path IS NOT NULL)
SELECT title_path,
       p[1] AS part1,
       CASE WHEN len(p) >= 2 THEN p[2] END AS part2,
       CASE WHEN len(p) >= 3 THEN p[3] END AS part3,
       CASE WHEN len(p) >= 4 THEN p[4] END AS part4,
       CASE WHEN len(p) >= 5 THEN array_to_string(p[5:], '|') END AS part5
FROM s
