-- Every distinct arrival with its key, flight date, division and route columns.
SELECT x.id, x.journey_key, x.flight_date, x.division_code, on_.label AS origin_name, op_.province_code AS origin_province_code, op_.province AS origin_province, dn_.label AS dest_name, dp_.province_code AS dest_province_code, dp_.province AS dest_province
FROM (SELECT DISTINCT rowkey AS id, upper(zjhm || flightNo || flightDate) AS journey_key,
             CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS flight_date, substr(zjhm, 1, 6) AS division_code, qfjcdm, ddjcdm
      FROM arrivals) x
LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) on_ ON x.qfjcdm = on_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) op_ ON x.qfjcdm = op_.code
      LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) dn_ ON x.ddjcdm = dn_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) dp_ ON x.ddjcdm = dp_.code
