-- Per passenger feed and flight day: rows, rows ingested after the flight day and the largest lag.
WITH r AS (
  SELECT 'bookings' AS feed, flightDate AS fd, xtLrsj AS t FROM bookings
  UNION ALL SELECT 'checkins', flightDate, xtLrsj FROM checkins
  UNION ALL SELECT 'screenings', flightDate, xtLrsj FROM screenings
  UNION ALL SELECT 'boardings', flightDate, xtLrsj FROM boardings
  UNION ALL SELECT 'arrivals', flightDate, xtLrsj FROM arrivals),
 p AS (
  SELECT feed,
         CASE WHEN regexp_full_match(fd, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(fd, '%d%b%y') AS DATE) END AS flight_date,
         CAST(CASE WHEN regexp_full_match(substr(t, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(t, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS ingest_day
  FROM r)
SELECT feed, flight_date, count(*) AS rows,
       count(*) FILTER (WHERE ingest_day - flight_date > 0) AS late_rows,
       CAST(max(ingest_day - flight_date) AS INTEGER) AS max_lag_days
FROM p WHERE flight_date IS NOT NULL AND ingest_day IS NOT NULL
GROUP BY feed, flight_date
