-- Mean clipped log loss of the saved retention network.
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
  WHERE a.signup_date BETWEEN DATE '2017-03-01' AND DATE '2017-03-10'),
rd AS (
SELECT user_id,
       COALESCE(buy_item_usepoint, 0) AS buy_item_usepoint, COALESCE(num_buy_itemidx, 0) AS num_buy_itemidx,
       COALESCE(buy_item_usecash, 0) AS buy_item_usecash, COALESCE(num_social_activity, 0) AS num_social_activity,
       COALESCE(num_get_randombox, 0) AS num_get_randombox, COALESCE(num_tt_start, 0) AS num_tt_start,
       COALESCE(num_invite_buddy, 0) AS num_invite_buddy, COALESCE(num_tt_play, 0) AS num_tt_play,
       COALESCE(num_change_nickname, 0) AS num_change_nickname, COALESCE(num_save_avatar, 0) AS num_save_avatar,
       COALESCE(num_tt_attend, 0) AS num_tt_attend, COALESCE(num_buy_randombox, 0) AS num_buy_randombox,
       COALESCE(num_login, 0) AS num_login, COALESCE(num_play, 0) AS num_play,
       COALESCE(lifetime_days, 0) AS lifetime_days,
       CASE WHEN COALESCE(lifetime_days, 0) > 2 THEN 1 ELSE 0 END AS survival
FROM rf),
mw AS (SELECT layer, i, j, value FROM saved_weights WHERE model_name = 'retention_mlp' AND kind = 'weight'),
mb AS (SELECT layer, j, value FROM saved_weights WHERE model_name = 'retention_mlp' AND kind = 'bias'),
h0 AS (
  SELECT user_id, 0 AS i, CAST(buy_item_usepoint AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 1 AS i, CAST(num_buy_itemidx AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 2 AS i, CAST(buy_item_usecash AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 3 AS i, CAST(num_social_activity AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 4 AS i, CAST(num_get_randombox AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 5 AS i, CAST(num_tt_start AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 6 AS i, CAST(num_invite_buddy AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 7 AS i, CAST(num_tt_play AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 8 AS i, CAST(num_change_nickname AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 9 AS i, CAST(num_save_avatar AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 10 AS i, CAST(num_tt_attend AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 11 AS i, CAST(num_buy_randombox AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 12 AS i, CAST(num_login AS DOUBLE) AS v FROM rd
  UNION ALL SELECT user_id, 13 AS i, CAST(num_play AS DOUBLE) AS v FROM rd),
h1 AS (
  SELECT h.user_id, w.j AS i, 1.0 / (1.0 + exp(-(sum(h.v * w.value) + b.value))) AS v
  FROM h0 h JOIN mw w ON w.layer = 0 AND w.i = h.i JOIN mb b ON b.layer = 0 AND b.j = w.j
  GROUP BY h.user_id, w.j, b.value),
h2 AS (
  SELECT h.user_id, w.j AS i, 1.0 / (1.0 + exp(-(sum(h.v * w.value) + b.value))) AS v
  FROM h1 h JOIN mw w ON w.layer = 1 AND w.i = h.i JOIN mb b ON b.layer = 1 AND b.j = w.j
  GROUP BY h.user_id, w.j, b.value),
h3 AS (
  SELECT h.user_id, w.j AS i, 1.0 / (1.0 + exp(-(sum(h.v * w.value) + b.value))) AS v
  FROM h2 h JOIN mw w ON w.layer = 2 AND w.i = h.i JOIN mb b ON b.layer = 2 AND b.j = w.j
  GROUP BY h.user_id, w.j, b.value),
h4 AS (
  SELECT h.user_id, w.j AS i, 1.0 / (1.0 + exp(-(sum(h.v * w.value) + b.value))) AS v
  FROM h3 h JOIN mw w ON w.layer = 3 AND w.i = h.i JOIN mb b ON b.layer = 3 AND b.j = w.j
  GROUP BY h.user_id, w.j, b.value),
h5 AS (
  SELECT h.user_id, w.j AS i, 1.0 / (1.0 + exp(-(sum(h.v * w.value) + b.value))) AS v
  FROM h4 h JOIN mw w ON w.layer = 4 AND w.i = h.i JOIN mb b ON b.layer = 4 AND b.j = w.j
  GROUP BY h.user_id, w.j, b.value),
scored AS (
  SELECT rd.user_id, h5.v AS probability, CASE WHEN h5.v > 0.5 THEN 1 ELSE 0 END AS prediction, rd.survival
  FROM rd JOIN h5 USING (user_id))
SELECT count(*) AS n, avg(-(survival * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
  + (1 - survival) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss FROM scored
