-- Route columns of arrivals ingested from 2024-03-01 00:00:00 to 2024-03-31 23:59:59.
SELECT x.id, on_.label AS origin_name, op_.province_code AS origin_province_code, op_.province AS origin_province, dn_.label AS dest_name, dp_.province_code AS dest_province_code, dp_.province AS dest_province
FROM (SELECT DISTINCT rowkey AS id, qfjcdm, ddjcdm FROM arrivals
      WHERE CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59') x
LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) on_ ON x.qfjcdm = on_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) op_ ON x.qfjcdm = op_.code
      LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) dn_ ON x.ddjcdm = dn_.code LEFT JOIN (SELECT jcszdm AS code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).c AS province_code, arg_min({'c': sfxzqh, 'n': sfm}, (sfxzqh, sfm)).n AS province FROM facilities WHERE sfxzqh IS NOT NULL GROUP BY jcszdm) dp_ ON x.ddjcdm = dp_.code
