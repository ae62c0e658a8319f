-- Per signup day in March 1-28: accounts, those with lifetime over two days, share.
WITH acct AS (
  SELECT user_id, signup_date, last_login, updated_at FROM (
    SELECT lower(channeluserid) AS user_id,
           CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) AS signup_date,
           login_time AS last_login, updated_at,
           row_number() OVER (PARTITION BY lower(channeluserid)
                              ORDER BY updated_at DESC, login_time DESC NULLS LAST) AS rn
    FROM user_info) WHERE rn = 1)
SELECT signup_date, count(*) AS accounts,
       count(*) FILTER (WHERE date_diff('day', signup_date, CAST(last_login AS DATE)) > 2) AS retained,
       count(*) FILTER (WHERE date_diff('day', signup_date, CAST(last_login AS DATE)) > 2) / count(*) AS rate
FROM acct WHERE signup_date BETWEEN DATE '2017-03-01' AND DATE '2017-03-28'
GROUP BY 1
