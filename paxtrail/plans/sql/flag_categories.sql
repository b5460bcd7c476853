-- Each distinct booking with the live alert categories matching its journey key.
WITH bk AS (SELECT DISTINCT rowkey AS id, upper(zjhm || flightNo || flightDate) AS journey_key FROM bookings),
     al AS (SELECT upper(zjhm || replace(flate, '-', '')) AS k, sjly FROM alerts WHERE xtZxbz = '0')
SELECT id, journey_key,
       (SELECT max(sjly) FROM al WHERE al.k = bk.journey_key AND al.sjly = '在逃') AS flag_wanted,
       (SELECT max(sjly) FROM al WHERE al.k = bk.journey_key AND al.sjly = '布控') AS flag_watch,
       (SELECT max(sjly) FROM al WHERE al.k = bk.journey_key AND al.sjly = '重点') AS flag_priority
FROM bk
