-- Distinct flights booked to fly on 2024-03-15 with schedule and route labels.
WITH vb AS (SELECT DISTINCT * EXCLUDE (fd), fd AS flight_date FROM (SELECT *, CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS fd FROM bookings WHERE coalesce(starts_with(zjhm, 'N') OR length(zjhm) = 18, false)) WHERE fd IS NOT NULL),
     air AS (SELECT coalesce(n.code, p.code) AS code, n.name, p.province_code, p.province FROM
  (SELECT itemValue AS code, min(itemName) AS name FROM dict_items
   WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) n
  FULL JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code,
                    arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province
             FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) p
  ON n.code = p.code),
     fl AS (SELECT DISTINCT flightNo, qfsj, ddsj, qfjcdm, ddjcdm FROM vb WHERE flight_date = DATE '2024-03-15')
SELECT fl.flightNo AS flight_no, DATE '2024-03-15' AS flight_date, fl.qfsj AS dep_time,
       fl.ddsj AS arr_time, fl.qfjcdm AS origin, fl.ddjcdm AS dest,
       o.name AS origin_name, o.province_code AS origin_province_code, o.province AS origin_province,
       d.name AS dest_name, d.province_code AS dest_province_code, d.province AS dest_province,
       TIMESTAMP '2024-07-16 00:00:00' AS computed_at
FROM fl LEFT JOIN air o ON fl.qfjcdm = o.code LEFT JOIN air d ON fl.ddjcdm = d.code
