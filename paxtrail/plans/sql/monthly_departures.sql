-- Raw boarding rows flying in March 2024.
SELECT '202403' AS id, count(*) AS departures, TIMESTAMP '2024-07-16 00:00:00' AS computed_at
FROM (SELECT CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS d FROM boardings)
WHERE d >= DATE '2024-03-01' AND d < DATE '2024-04-01'
