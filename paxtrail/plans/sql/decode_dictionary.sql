-- Dictionary labels of each distinct booking.
WITH bk AS (SELECT DISTINCT rowkey AS id, zjlx, substr(zjhm, 1, 6) AS division_code, qfjcdm, ddjcdm FROM bookings)
SELECT bk.id, t.label AS doc_type_name, bk.division_code, dv.label AS division_name,
       o.label AS origin_name, d.label AS dest_name
FROM bk LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_GA_ZJLX' AND xtZxbz = '0' GROUP BY itemValue) t ON bk.zjlx = t.code
        LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_GA_XZQH' AND xtZxbz = '0' GROUP BY itemValue) dv ON bk.division_code = dv.code
        LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) o ON bk.qfjcdm = o.code
        LEFT JOIN (SELECT itemValue AS code, min(itemName) AS label FROM dict_items WHERE dictLabel = 'DB_YW_JCDM' AND xtZxbz = '0' GROUP BY itemValue) d ON bk.ddjcdm = d.code
