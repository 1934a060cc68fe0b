WITH pk AS (
  SELECT 'wh_dimdate' AS t, 'datetime_skey' AS c, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS v FROM (SELECT datetime_skey AS k, count(*) AS n FROM wh_dimdate GROUP BY 1)
  UNION ALL SELECT 'wh_dimplatform', 'platform_skey', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) FROM (SELECT platform_skey AS k, count(*) AS n FROM wh_dimplatform GROUP BY 1)
  UNION ALL SELECT 'wh_dimsite', 'site_skey', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) FROM (SELECT site_skey AS k, count(*) AS n FROM wh_dimsite GROUP BY 1)
  UNION ALL SELECT 'wh_dimvideo', 'video_skey', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) FROM (SELECT video_skey AS k, count(*) AS n FROM wh_dimvideo GROUP BY 1)
)
SELECT 'wh_dimplatform' AS table_name, 'not_null' AS constraint_type, 'platform_skey' AS column_name, count(*) FILTER (WHERE platform_skey IS NULL) AS violating_rows FROM wh_dimplatform
UNION ALL SELECT 'wh_dimplatform', 'not_null', 'platform_type', count(*) FILTER (WHERE platform_type IS NULL) FROM wh_dimplatform
UNION ALL SELECT 'wh_dimsite', 'not_null', 'site_skey', count(*) FILTER (WHERE site_skey IS NULL) FROM wh_dimsite
UNION ALL SELECT 'wh_dimsite', 'not_null', 'site', count(*) FILTER (WHERE site IS NULL) FROM wh_dimsite
UNION ALL SELECT 'wh_dimvideo', 'not_null', 'video_skey', count(*) FILTER (WHERE video_skey IS NULL) FROM wh_dimvideo
UNION ALL SELECT 'wh_dimvideo', 'not_null', 'video_title', count(*) FILTER (WHERE video_title IS NULL) FROM wh_dimvideo
UNION ALL SELECT 'wh_facttable', 'not_null', 'events', count(*) FILTER (WHERE events IS NULL) FROM wh_facttable
UNION ALL SELECT 'wh_dimplatform', 'length', 'platform_type', count(*) FILTER (WHERE length(platform_type) > 200) FROM wh_dimplatform
UNION ALL SELECT 'wh_dimsite', 'length', 'site', count(*) FILTER (WHERE length(site) > 200) FROM wh_dimsite
UNION ALL SELECT 'wh_facttable', 'length', 'events', count(*) FILTER (WHERE octet_length(encode(events)) > 150) FROM wh_facttable
UNION ALL SELECT t, 'primary_key', c, v FROM pk
UNION ALL SELECT 'wh_facttable', 'foreign_key', 'datetime_skey', count(*) FILTER (WHERE datetime_skey IS NOT NULL AND datetime_skey NOT IN (SELECT datetime_skey FROM wh_dimdate WHERE datetime_skey IS NOT NULL)) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'foreign_key', 'platform_skey', count(*) FILTER (WHERE platform_skey IS NOT NULL AND platform_skey NOT IN (SELECT platform_skey FROM wh_dimplatform WHERE platform_skey IS NOT NULL)) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'foreign_key', 'site_skey', count(*) FILTER (WHERE site_skey IS NOT NULL AND site_skey NOT IN (SELECT site_skey FROM wh_dimsite WHERE site_skey IS NOT NULL)) FROM wh_facttable
UNION ALL SELECT 'wh_facttable', 'foreign_key', 'video_skey', count(*) FILTER (WHERE video_skey IS NOT NULL AND video_skey NOT IN (SELECT video_skey FROM wh_dimvideo WHERE video_skey IS NOT NULL)) FROM wh_facttable
