SELECT 'wh_dimdate' AS table_name, strftime(datetime_skey, '%Y-%m-%d %H:%M') AS key_text, count(*) AS rows, count(DISTINCT datetime_skey) + max(CASE WHEN datetime_skey IS NULL THEN 1 ELSE 0 END) AS distinct_rows
FROM wh_dimdate GROUP BY datetime_skey HAVING datetime_skey IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dimplatform', CAST(platform_skey AS VARCHAR), count(*), (SELECT count(*) FROM (SELECT DISTINCT platform_skey AS k, platform_type FROM wh_dimplatform) d WHERE d.k IS NOT DISTINCT FROM g.platform_skey)
FROM wh_dimplatform g GROUP BY platform_skey HAVING platform_skey IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dimsite', CAST(site_skey AS VARCHAR), count(*), (SELECT count(*) FROM (SELECT DISTINCT site_skey AS k, site FROM wh_dimsite) d WHERE d.k IS NOT DISTINCT FROM g.site_skey)
FROM wh_dimsite g GROUP BY site_skey HAVING site_skey IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dimvideo', CAST(video_skey AS VARCHAR), count(*), (SELECT count(*) FROM (SELECT DISTINCT video_skey AS k, video_title FROM wh_dimvideo) d WHERE d.k IS NOT DISTINCT FROM g.video_skey)
FROM wh_dimvideo g GROUP BY video_skey HAVING video_skey IS NULL OR count(*) > 1
