-- Accounts per day of their earliest registration.
WITH reg AS (
  SELECT lower(channeluserid) AS user_id, CAST(min(now_2) AS DATE) AS reg_date
  FROM game_log
  WHERE logid = 1 AND logdetailid = 1 AND channeluserid IS NOT NULL AND now_2 IS NOT NULL
  GROUP BY 1)
SELECT reg_date, count(*) AS new_users FROM reg GROUP BY 1
