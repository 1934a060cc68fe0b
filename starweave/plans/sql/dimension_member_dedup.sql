SELECT video_skey, video_title, count(*) AS copies FROM wh_dimvideo GROUP BY ALL
