-- Each account's behavior events numbered from 1 by time, then code.
SELECT lower(channeluserid) AS user_id, now_2 AS ts,
       COALESCE(CAST(logid AS VARCHAR) || '-' || CAST(logdetailid AS VARCHAR), '0') AS code,
       row_number() OVER (PARTITION BY lower(channeluserid) ORDER BY now_2,
         COALESCE(CAST(logid AS VARCHAR) || '-' || CAST(logdetailid AS VARCHAR), '0')) AS seq
FROM game_log
WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid IS NOT NULL AND logid <> 101
