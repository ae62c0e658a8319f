-- Rows per folder hour (2017-03-01 00 to 2017-03-30 23) and catalog code.
WITH hours AS (
  SELECT strftime(DATE '2017-03-01' + CAST(h // 24 AS INTEGER), '%Y-%m-%d') AS dt,
         lpad(CAST(h % 24 AS VARCHAR), 2, '0') AS hh
  FROM range(0, 720) t(h)),
cat AS (SELECT DISTINCT logid, logdetailid FROM log_codes),
cnt AS (
  SELECT dt, hh, logid, logdetailid, count(*) AS n FROM game_log
  WHERE logid IS NOT NULL AND logdetailid IS NOT NULL GROUP BY ALL)
SELECT h.dt, h.hh, c.logid, c.logdetailid, COALESCE(n.n, 0) AS n, COALESCE(n.n, 0) > 0 AS present
FROM hours h CROSS JOIN cat c
LEFT JOIN cnt n ON n.dt = h.dt AND n.hh = h.hh AND n.logid = c.logid AND n.logdetailid = c.logdetailid
