SELECT 'datetime_skey' AS fk_column, strftime(datetime_skey, '%Y-%m-%d %H:%M') AS key_text, count(*) AS fact_rows FROM wh_facttable f
WHERE datetime_skey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dimdate d WHERE d.datetime_skey = f.datetime_skey) GROUP BY datetime_skey
UNION ALL SELECT 'platform_skey', CAST(platform_skey AS VARCHAR), count(*) FROM wh_facttable f
WHERE platform_skey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dimplatform d WHERE d.platform_skey = f.platform_skey) GROUP BY platform_skey
UNION ALL SELECT 'site_skey', CAST(site_skey AS VARCHAR), count(*) FROM wh_facttable f
WHERE site_skey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dimsite d WHERE d.site_skey = f.site_skey) GROUP BY site_skey
UNION ALL SELECT 'video_skey', CAST(video_skey AS VARCHAR), count(*) FROM wh_facttable f
WHERE video_skey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dimvideo d WHERE d.video_skey = f.video_skey) GROUP BY video_skey
