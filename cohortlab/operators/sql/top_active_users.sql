-- The ten accounts with the most behavior events; ties by id.
WITH n AS (
  SELECT lower(channeluserid) AS user_id, count(*) AS n FROM game_log
  WHERE channeluserid IS NOT NULL AND now_2 IS NOT NULL AND logid IS NOT NULL AND logid <> 101
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM n ORDER BY n DESC, user_id LIMIT 10
