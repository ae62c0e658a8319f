-- Per signup day of 2017-03-01..28: accounts, mean zero-filled signup-day features, retained share.
WITH acct AS (
  SELECT user_id, signup_date, last_login FROM (
    SELECT lower(channeluserid) AS user_id,
           CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) AS signup_date, login_time AS last_login,
           row_number() OVER (PARTITION BY lower(channeluserid)
                              ORDER BY updated_at DESC, login_time DESC NULLS LAST) AS rn
    FROM user_info) WHERE rn = 1),
feat AS (
  SELECT CAST(now_2 AS DATE) AS event_date, lower(channeluserid) AS user_id,
    CAST(COALESCE(sum(CASE WHEN logid = 4 AND logdetailid = 1 THEN usepoint END), 0) AS BIGINT) AS buy_item_usepoint,
    count(CASE WHEN logid = 4 AND logdetailid = 1 THEN itemidx END) AS num_buy_itemidx,
    CAST(COALESCE(sum(CASE WHEN logid = 4 AND logdetailid = 1 THEN usecash END), 0) AS BIGINT) AS buy_item_usecash,
    count(CASE WHEN logid = 10 AND logdetailid = 100 THEN socialtype END) AS num_social_activity,
    count(CASE WHEN logid = 108 AND logdetailid = 101 THEN boxidx END) AS num_get_randombox,
    count(CASE WHEN logid = 120 AND logdetailid = 2 THEN tournamenttype END) AS num_tt_start,
    count(CASE WHEN logid = 6 AND logdetailid = 100 THEN hashed_talk_user_id END) AS num_invite_buddy,
    count(CASE WHEN logid = 3 AND logdetailid = 5 THEN result END) AS num_tt_play,
    count(CASE WHEN logid = 20 AND logdetailid = 1 THEN updatenickname END) AS num_change_nickname,
    count(CASE WHEN logid = 20 AND logdetailid = 100 THEN updategender END) AS num_save_avatar,
    count(CASE WHEN logid = 120 AND logdetailid = 1 THEN r_key END) AS num_tt_attend,
    count(CASE WHEN logid = 108 AND logdetailid = 100 THEN boxidx END) AS num_buy_randombox,
    count(CASE WHEN logid = 1 AND logdetailid = 2 THEN now_2 END) AS num_login,
    count(CASE WHEN logid = 3 AND logdetailid = 2 THEN result END) AS num_play
  FROM game_log
  WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND (
    (logid = 4 AND logdetailid = 1) OR (logid = 10 AND logdetailid = 100) OR (logid = 108 AND logdetailid = 101)
    OR (logid = 120 AND logdetailid = 2) OR (logid = 6 AND logdetailid = 100) OR (logid = 3 AND logdetailid = 5)
    OR (logid = 20 AND logdetailid = 1) OR (logid = 20 AND logdetailid = 100) OR (logid = 120 AND logdetailid = 1)
    OR (logid = 108 AND logdetailid = 100) OR (logid = 1 AND logdetailid = 2) OR (logid = 3 AND logdetailid = 2))
  GROUP BY 1, 2),
rf AS (
  SELECT a.user_id, a.signup_date,
         f.buy_item_usepoint, f.num_buy_itemidx, f.buy_item_usecash, f.num_social_activity, f.num_get_randombox,
         f.num_tt_start, f.num_invite_buddy, f.num_tt_play, f.num_change_nickname, f.num_save_avatar,
         f.num_tt_attend, f.num_buy_randombox, f.num_login, f.num_play,
         CAST(date_diff('day', a.signup_date, CAST(a.last_login AS DATE)) AS BIGINT) AS lifetime_days
  FROM acct a LEFT JOIN feat f ON f.user_id = a.user_id AND f.event_date = a.signup_date
  WHERE a.signup_date BETWEEN DATE '2017-03-01' AND DATE '2017-03-28'),
lab AS (
SELECT signup_date, user_id,
       COALESCE(buy_item_usepoint, 0) AS buy_item_usepoint, COALESCE(num_buy_itemidx, 0) AS num_buy_itemidx,
       COALESCE(buy_item_usecash, 0) AS buy_item_usecash, COALESCE(num_social_activity, 0) AS num_social_activity,
       COALESCE(num_get_randombox, 0) AS num_get_randombox, COALESCE(num_tt_start, 0) AS num_tt_start,
       COALESCE(num_invite_buddy, 0) AS num_invite_buddy, COALESCE(num_tt_play, 0) AS num_tt_play,
       COALESCE(num_change_nickname, 0) AS num_change_nickname, COALESCE(num_save_avatar, 0) AS num_save_avatar,
       COALESCE(num_tt_attend, 0) AS num_tt_attend, COALESCE(num_buy_randombox, 0) AS num_buy_randombox,
       COALESCE(num_login, 0) AS num_login, COALESCE(num_play, 0) AS num_play,
       COALESCE(lifetime_days, 0) AS lifetime_days,
       CASE WHEN COALESCE(lifetime_days, 0) > 2 THEN 1 ELSE 0 END AS survival
FROM rf)
SELECT signup_date, count(*) AS accounts,
       avg(buy_item_usepoint) AS mean_buy_item_usepoint,
       avg(num_buy_itemidx) AS mean_num_buy_itemidx,
       avg(buy_item_usecash) AS mean_buy_item_usecash,
       avg(num_social_activity) AS mean_num_social_activity,
       avg(num_get_randombox) AS mean_num_get_randombox,
       avg(num_tt_start) AS mean_num_tt_start,
       avg(num_invite_buddy) AS mean_num_invite_buddy,
       avg(num_tt_play) AS mean_num_tt_play,
       avg(num_change_nickname) AS mean_num_change_nickname,
       avg(num_save_avatar) AS mean_num_save_avatar,
       avg(num_tt_attend) AS mean_num_tt_attend,
       avg(num_buy_randombox) AS mean_num_buy_randombox,
       avg(num_login) AS mean_num_login,
       avg(num_play) AS mean_num_play,
       avg(survival) AS retained_share
FROM lab GROUP BY signup_date
