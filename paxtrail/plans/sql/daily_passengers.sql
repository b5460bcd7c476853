-- Distinct journey keys booked to fly on 2024-03-15; all NULL keys count as one.
WITH vb AS (SELECT DISTINCT * EXCLUDE (fd), fd AS flight_date FROM (SELECT *, CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS fd FROM bookings WHERE coalesce(starts_with(zjhm, 'N') OR length(zjhm) = 18, false)) WHERE fd IS NOT NULL)
SELECT strftime(flight_date, '%Y-%m-%d') AS id, flight_date,
       count(DISTINCT upper(zjhm || flightNo || flightDate)) + max(CASE WHEN upper(zjhm || flightNo || flightDate) IS NULL THEN 1 ELSE 0 END) AS passengers,
       TIMESTAMP '2024-07-16 00:00:00' AS computed_at
FROM vb WHERE flight_date = DATE '2024-03-15' GROUP BY flight_date
