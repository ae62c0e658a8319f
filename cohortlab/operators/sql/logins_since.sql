-- Accounts that signed up on or after 2017-03-01.
WITH acct AS (
  SELECT user_id, signup_date, last_login, updated_at FROM (
    SELECT lower(channeluserid) AS user_id,
           CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) AS signup_date,
           login_time AS last_login, updated_at,
           row_number() OVER (PARTITION BY lower(channeluserid)
                              ORDER BY updated_at DESC, login_time DESC NULLS LAST) AS rn
    FROM user_info) WHERE rn = 1)
SELECT user_id, signup_date, last_login FROM acct WHERE signup_date >= DATE '2017-03-01'
