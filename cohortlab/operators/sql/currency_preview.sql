-- The first five currency rows of 2017-03-10 to 2017-03-19 in a total order.
SELECT CAST(row_number() OVER (ORDER BY datedt NULLS FIRST, channeluserid NULLS FIRST, mycash NULLS FIRST,
         mypoint NULLS FIRST, chargecash NULLS FIRST, usecash NULLS FIRST, usepoint NULLS FIRST) AS INTEGER) AS rank,
       datedt, channeluserid, mycash, mypoint, chargecash, usecash, usepoint
FROM user_currency
WHERE CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) BETWEEN DATE '2017-03-10' AND DATE '2017-03-19'
ORDER BY rank LIMIT 5
