-- Character purchases (5-1) with their payload columns.
SELECT lower(channeluserid) AS user_id, now_2 AS ts, characteridx, usecash, mycash, usepoint, mypoint
FROM game_log
WHERE logid = 5 AND logdetailid = 1 AND channeluserid IS NOT NULL
