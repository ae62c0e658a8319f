-- Typed core events of rows with id, time and log id; known = code in the catalog.
WITH cat AS (SELECT DISTINCT logid, logdetailid FROM log_codes)
SELECT lower(g.channeluserid) AS user_id, g.now_2 AS ts, g.logid AS log_id, g.logdetailid AS detail_id,
       COALESCE(CAST(g.logid AS VARCHAR) || '-' || CAST(g.logdetailid AS VARCHAR), '0') AS code,
       CAST(g.now_2 AS DATE) AS event_date,
       EXISTS (SELECT 1 FROM cat c WHERE c.logid = g.logid AND c.logdetailid = g.logdetailid) AS known,
       g.dt, g.hh
FROM game_log g
WHERE g.channeluserid IS NOT NULL AND g.now_2 IS NOT NULL AND g.logid IS NOT NULL
