-- Boardings flying in the month containing 2024-03-15 (as of 2024-03-16 minus one day).
SELECT id, flight_date FROM (
  SELECT rowkey AS id, CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS flight_date FROM boardings)
WHERE flight_date >= DATE '2024-03-01' AND flight_date < DATE '2024-04-01'
