-- Behavior events of registered accounts with registration time and calendar age.
WITH ev AS (
  SELECT lower(channeluserid) AS user_id, now_2 AS ts,
         COALESCE(CAST(logid AS VARCHAR) || '-' || CAST(logdetailid AS VARCHAR), '0') AS code,
         CAST(now_2 AS DATE) AS event_date
  FROM game_log
  WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid IS NOT NULL AND logid <> 101),
reg AS (
  SELECT lower(channeluserid) AS user_id, min(now_2) AS reg_ts, CAST(min(now_2) AS DATE) AS reg_date
  FROM game_log
  WHERE logid = 1 AND logdetailid = 1 AND channeluserid IS NOT NULL AND now_2 IS NOT NULL
  GROUP BY 1),
coh AS (
  SELECT e.user_id, e.ts, e.code, r.reg_ts, r.reg_date,
         CAST(date_diff('day', r.reg_date, e.event_date) AS INTEGER) AS age_days
  FROM ev e JOIN reg r USING (user_id)),
fp AS (
  SELECT user_id, min(reg_ts) AS reg_ts, min(ts) AS first_purchase_ts
  FROM coh WHERE code = '2-1' AND age_days <= 3 GROUP BY 1),
anybuy AS (SELECT DISTINCT user_id FROM coh WHERE code = '2-1'),
buyer_ev AS (
  SELECT c.user_id, c.ts, c.code, c.age_days FROM coh c JOIN fp USING (user_id)
  WHERE c.ts < fp.first_purchase_ts),
nonbuyer_ev AS (
  SELECT c.user_id, c.ts, c.code, c.age_days FROM coh c
  WHERE c.age_days <= 3 AND c.user_id NOT IN (SELECT user_id FROM anybuy)),
labeled AS (
  SELECT user_id, ts, code, 1 AS buy FROM buyer_ev
  UNION ALL SELECT user_id, ts, code, 0 AS buy FROM nonbuyer_ev)
SELECT user_id, ts, code, reg_ts, age_days FROM coh
