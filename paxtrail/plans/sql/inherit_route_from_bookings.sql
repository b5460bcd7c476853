-- Screenings and boardings with the route of the newest booking of their journey key.
WITH donor AS (
  SELECT k, arg_max({'o': qfjcdm, 'd': ddjcdm}, (t IS NOT NULL, t, rowkey)) AS r
  FROM (SELECT upper(zjhm || flightNo || flightDate) AS k, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t, rowkey, qfjcdm, ddjcdm FROM bookings)
  WHERE k IS NOT NULL GROUP BY k),
 tg AS (SELECT DISTINCT 'screenings' AS feed, rowkey AS id, upper(idcard || flightNo || flightDate) AS k FROM screenings
        UNION ALL
        SELECT DISTINCT 'boardings', rowkey, upper(cNumber || flightNo || flightDate) FROM boardings)
SELECT tg.feed, tg.id, on_.label AS origin_name, op_.province_code AS origin_province_code, op_.province AS origin_province, dn_.label AS dest_name, dp_.province_code AS dest_province_code, dp_.province AS dest_province
FROM tg JOIN (SELECT k, r.o AS o, r.d AS d FROM donor) x ON tg.k = x.k
LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) on_ ON x.o = on_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) op_ ON x.o = op_.code
      LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) dn_ ON x.d = dn_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) dp_ ON x.d = dp_.code
