-- Raw rows per feed and ingest day from 2024-01-01 to 2024-07-15, zero for empty days.
WITH days AS (SELECT CAST(d AS DATE) AS period FROM range(DATE '2024-01-01', DATE '2024-07-16', INTERVAL 1 DAY) t(d)),
     feeds AS (SELECT * FROM (VALUES ('bookings'), ('checkins'), ('screenings'), ('boardings'),
                                     ('arrivals'), ('alerts'), ('alert_sources')) v(feed)),
     rows_ AS (
       SELECT 'bookings' AS feed, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t FROM bookings
       UNION ALL SELECT 'checkins', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM checkins
       UNION ALL SELECT 'screenings', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM screenings
       UNION ALL SELECT 'boardings', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM boardings
       UNION ALL SELECT 'arrivals', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM arrivals
       UNION ALL SELECT 'alerts', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM alerts
       UNION ALL SELECT 'alert_sources', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM alert_sources),
     counts AS (SELECT feed, CAST(t AS DATE) AS period, count(*) AS n FROM rows_ WHERE t IS NOT NULL GROUP BY ALL)
SELECT f.feed, d.period, coalesce(c.n, 0) AS rows
FROM feeds f CROSS JOIN days d LEFT JOIN counts c ON c.feed = f.feed AND c.period = d.period
