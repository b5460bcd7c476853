-- Catch-up route patches at 2024-07-16 00:00 when every mirror row is pending.
WITH bk AS (SELECT DISTINCT rowkey, upper(zjhm || flightNo || flightDate) AS k, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t,
                   qfjcdm, ddjcdm FROM bookings),
     named AS (SELECT bk.* FROM bk JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) n ON bk.qfjcdm = n.code),
     donor AS (SELECT k, arg_max({'o': qfjcdm, 'd': ddjcdm}, (t, rowkey)) AS r FROM named
               WHERE t >= TIMESTAMP '2024-06-16 00:00:00' AND k IS NOT NULL GROUP BY k),
     stage AS (SELECT DISTINCT 'screenings' AS feed, rowkey AS id,
                      upper(idcard || flightNo || flightDate) AS k FROM screenings
               UNION ALL
               SELECT DISTINCT 'boardings', rowkey, upper(cNumber || flightNo || flightDate) FROM boardings),
     x AS (SELECT 'bookings' AS feed, rowkey AS id, qfjcdm AS o, ddjcdm AS d FROM named
           UNION ALL
           SELECT stage.feed, stage.id, donor.r.o, donor.r.d FROM stage JOIN donor ON stage.k = donor.k)
SELECT x.feed, x.id, on_.label AS origin_name, op_.province_code AS origin_province_code, op_.province AS origin_province, dn_.label AS dest_name, dp_.province_code AS dest_province_code, dp_.province AS dest_province
FROM x
LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) on_ ON x.o = on_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) op_ ON x.o = op_.code
      LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) dn_ ON x.d = dn_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) dp_ ON x.d = dp_.code
