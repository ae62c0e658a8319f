-- Accounts of each registration day that are active on each following day, to 2017-03-28.
WITH reg AS (
  SELECT lower(channeluserid) AS user_id, CAST(min(now_2) AS DATE) AS reg_date FROM game_log
  WHERE logid = 1 AND logdetailid = 1 AND channeluserid IS NOT NULL AND now_2 IS NOT NULL
  GROUP BY 1 HAVING CAST(min(now_2) AS DATE) BETWEEN DATE '2017-03-01' AND DATE '2017-03-28'),
act AS (
  SELECT DISTINCT lower(channeluserid) AS user_id, CAST(now_2 AS DATE) AS day FROM game_log
  WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid <> 101),
size AS (SELECT reg_date, count(*) AS registered FROM reg GROUP BY 1),
grid AS (
  SELECT reg_date, registered,
         UNNEST(range(0, date_diff('day', reg_date, DATE '2017-03-28') + 1)) AS day_number FROM size),
n AS (SELECT reg_date, date_diff('day', reg_date, day) AS day_number, count(*) AS active
      FROM reg JOIN act USING (user_id) GROUP BY 1, 2)
SELECT reg_date, CAST(day_number AS INT) AS day_number, registered, COALESCE(active, 0) AS active,
       COALESCE(active, 0) / registered AS rate
FROM grid LEFT JOIN n USING (reg_date, day_number)
