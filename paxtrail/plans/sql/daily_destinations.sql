-- Booking rows per destination province for flights on 2024-03-15.
WITH vb AS (SELECT DISTINCT * EXCLUDE (fd), fd AS flight_date FROM (SELECT *, CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS fd FROM bookings WHERE coalesce(starts_with(zjhm, 'N') OR length(zjhm) = 18, false)) WHERE fd IS NOT NULL),
     prov AS (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code,
                     arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province
              FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm)
SELECT p.province_code || strftime(vb.flight_date, '%Y-%m-%d') AS id, vb.flight_date,
       p.province_code, p.province, count(DISTINCT vb.rowkey) AS bookings,
       TIMESTAMP '2024-07-16 00:00:00' AS computed_at
FROM vb LEFT JOIN prov p ON vb.ddjcdm = p.code
WHERE vb.flight_date = DATE '2024-03-15'
GROUP BY vb.flight_date, p.province_code, p.province
