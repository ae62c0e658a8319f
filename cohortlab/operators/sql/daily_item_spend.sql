-- Item purchases (4-1) per account and day.
SELECT CAST(now_2 AS DATE) AS event_date, lower(channeluserid) AS user_id,
       CAST(COALESCE(sum(usecash), 0) AS BIGINT) AS cash, CAST(COALESCE(sum(usepoint), 0) AS BIGINT) AS points,
       count(itemidx) AS items
FROM game_log
WHERE logid = 4 AND logdetailid = 1 AND channeluserid IS NOT NULL AND now_2 IS NOT NULL
GROUP BY 1, 2
