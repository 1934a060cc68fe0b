WITH r AS (SELECT row_number() OVER () AS rid, events FROM video_log WHERE events IS NOT NULL),
c AS (SELECT rid, trim(unnest(string_split(events, ','))) AS code FROM r)
SELECT code, count(*) AS occurrences, count(DISTINCT rid) AS rows FROM c WHERE code <> '' GROUP BY code
