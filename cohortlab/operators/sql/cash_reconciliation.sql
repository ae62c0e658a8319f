-- Cash charged per account and day, event log against currency table, where either is not 0.
WITH purchases AS (
  SELECT DISTINCT * EXCLUDE (channeluserid, dt, hh), lower(channeluserid) AS user_id FROM game_log
  WHERE logid = 2 AND logdetailid = 1 AND channeluserid IS NOT NULL AND now_2 IS NOT NULL),
charges AS (
  SELECT DISTINCT * EXCLUDE (channeluserid), lower(channeluserid) AS user_id FROM user_currency),
l AS (SELECT CAST(now_2 AS DATE) AS event_date, user_id, sum(usecash) AS cash FROM purchases GROUP BY 1, 2),
t AS (SELECT CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) AS event_date, user_id, sum(chargecash) AS cash
      FROM charges GROUP BY 1, 2 HAVING event_date IS NOT NULL)
SELECT event_date, user_id, CAST(COALESCE(l.cash, 0) AS BIGINT) AS log_cash,
       CAST(COALESCE(t.cash, 0) AS BIGINT) AS table_cash,
       CAST(COALESCE(l.cash, 0) - COALESCE(t.cash, 0) AS BIGINT) AS difference
FROM l FULL JOIN t USING (event_date, user_id)
WHERE COALESCE(l.cash, 0) <> 0 OR COALESCE(t.cash, 0) <> 0
