-- Bookings ingested from 2024-06-01 whose journey key was not stored before then.
WITH b AS (SELECT rowkey AS id, upper(zjhm || flightNo || flightDate) AS journey_key,
                  CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t FROM bookings),
     stored AS (SELECT DISTINCT journey_key FROM b
                WHERE t < TIMESTAMP '2024-06-01 00:00:00' AND journey_key IS NOT NULL)
SELECT DISTINCT id, journey_key FROM b
WHERE t >= TIMESTAMP '2024-06-01 00:00:00'
  AND (journey_key IS NULL OR journey_key NOT IN (SELECT journey_key FROM stored))
