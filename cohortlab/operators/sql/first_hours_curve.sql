-- Per registration day and hour 0..99 after registering: accounts and mean behavior events per account.
WITH ev AS (
  SELECT lower(channeluserid) AS user_id, now_2 AS ts FROM game_log
  WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid IS NOT NULL AND logid <> 101),
reg AS (
  SELECT lower(channeluserid) AS user_id, min(now_2) AS reg_ts FROM game_log
  WHERE logid = 1 AND logdetailid = 1 AND channeluserid IS NOT NULL AND now_2 IS NOT NULL GROUP BY 1),
acc AS (SELECT CAST(reg_ts AS DATE) AS reg_date, count(*) AS accounts FROM reg GROUP BY 1),
cnt AS (
  SELECT CAST(r.reg_ts AS DATE) AS reg_date,
         CAST(floor(date_diff('second', r.reg_ts, e.ts) / 3600) AS INTEGER) AS hour, count(*) AS events
  FROM ev e JOIN reg r USING (user_id)
  WHERE date_diff('second', r.reg_ts, e.ts) >= 0 AND date_diff('second', r.reg_ts, e.ts) < 360000
  GROUP BY 1, 2)
SELECT a.reg_date, CAST(h.hour AS INTEGER) AS hour, a.accounts, COALESCE(c.events, 0) / a.accounts AS mean_events
FROM acc a CROSS JOIN range(0, 100) h(hour)
LEFT JOIN cnt c ON c.reg_date = a.reg_date AND c.hour = h.hour
