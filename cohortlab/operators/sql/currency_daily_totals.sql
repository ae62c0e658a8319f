-- Daily totals over distinct currency rows.
WITH d AS (SELECT DISTINCT * FROM user_currency)
SELECT CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) AS event_date,
       count(DISTINCT lower(channeluserid)) AS accounts,
       CAST(COALESCE(sum(chargecash), 0) AS BIGINT) AS charged,
       CAST(COALESCE(sum(usecash), 0) AS BIGINT) AS cash_spent,
       CAST(COALESCE(sum(usepoint), 0) AS BIGINT) AS points_spent
FROM d GROUP BY 1
