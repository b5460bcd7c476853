-- Journey keys checked in for 2024-03-15 with no boarding record.
WITH c AS (SELECT upper(cNumber || flightNo || flightDate) AS k, rowkey, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t
           FROM checkins WHERE CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END = DATE '2024-03-15'),
     b AS (SELECT DISTINCT upper(cNumber || flightNo || flightDate) AS k FROM boardings
           WHERE upper(cNumber || flightNo || flightDate) IS NOT NULL)
SELECT k AS journey_key, arg_max(rowkey, (t IS NOT NULL, t, rowkey)) AS checkin_id,
       count(DISTINCT rowkey) AS checkins
FROM c WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM b) GROUP BY k
