-- Per flight day: distinct journey keys and how many reached each stage.
WITH s AS (
  SELECT 'booking' AS stage, upper(zjhm || flightNo || flightDate) AS k, CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS d FROM bookings
  UNION ALL SELECT 'checkin', upper(cNumber || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END FROM checkins
  UNION ALL SELECT 'screening', upper(idcard || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END FROM screenings
  UNION ALL SELECT 'boarding', upper(cNumber || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END FROM boardings)
SELECT d AS flight_date, count(DISTINCT k) AS journeys,
       count(DISTINCT k) FILTER (WHERE stage = 'booking') AS booked,
       count(DISTINCT k) FILTER (WHERE stage = 'checkin') AS checked_in,
       count(DISTINCT k) FILTER (WHERE stage = 'screening') AS screened,
       count(DISTINCT k) FILTER (WHERE stage = 'boarding') AS boarded
FROM s WHERE k IS NOT NULL AND d IS NOT NULL GROUP BY d
