-- Account behavior events: id, time and log id present, system log id 101 removed.
SELECT lower(channeluserid) AS user_id, now_2 AS ts,
       COALESCE(CAST(logid AS VARCHAR) || '-' || CAST(logdetailid AS VARCHAR), '0') AS code,
       CAST(now_2 AS DATE) AS event_date
FROM game_log
WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid IS NOT NULL AND logid <> 101
