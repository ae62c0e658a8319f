-- Currency rows of 2017-03-10 to 2017-03-19, compared as dates.
SELECT *, CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) AS event_date
FROM user_currency
WHERE CAST(TRY_STRPTIME(datedt, '%Y-%m-%d') AS DATE) BETWEEN DATE '2017-03-10' AND DATE '2017-03-19'
