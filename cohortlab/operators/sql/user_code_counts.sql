-- Behavior events per account and code.
SELECT lower(channeluserid) AS user_id,
       COALESCE(CAST(logid AS VARCHAR) || '-' || CAST(logdetailid AS VARCHAR), '0') AS code,
       count(*) AS n
FROM game_log
WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid IS NOT NULL AND logid <> 101
GROUP BY 1, 2
