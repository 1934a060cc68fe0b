SELECT 'wh_dimdate' AS table_name, 'datetime_skey' AS column_name, false AS required, count(*) FILTER (WHERE datetime_skey IS NULL) AS null_count FROM wh_dimdate
UNION ALL SELECT 'wh_dimplatform', 'platform_skey', true, count(*) FILTER (WHERE platform_skey IS NULL) FROM wh_dimplatform
UNION ALL SELECT 'wh_dimplatform', 'platform_type', true, count(*) FILTER (WHERE platform_type IS NULL) FROM wh_dimplatform
UNION ALL SELECT 'wh_dimsite', 'site_skey', true, count(*) FILTER (WHERE site_skey IS NULL) FROM wh_dimsite
UNION ALL SELECT 'wh_dimsite', 'site', true, count(*) FILTER (WHERE site IS NULL) FROM wh_dimsite
UNION ALL SELECT 'wh_dimvideo', 'video_skey', true, count(*) FILTER (WHERE video_skey IS NULL) FROM wh_dimvideo
UNION ALL SELECT 'wh_dimvideo', 'video_title', true, count(*) FILTER (WHERE video_title IS NULL) FROM wh_dimvideo
UNION ALL SELECT 'wh_facttable', 'datetime_skey', false, count(*) FILTER (WHERE datetime_skey IS NULL) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'platform_skey', false, count(*) FILTER (WHERE platform_skey IS NULL) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'site_skey', false, count(*) FILTER (WHERE site_skey IS NULL) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'video_skey', false, count(*) FILTER (WHERE video_skey IS NULL) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'events', true, count(*) FILTER (WHERE events IS NULL) FROM wh_facttable
