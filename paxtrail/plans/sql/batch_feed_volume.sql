-- Stage-feed rows ingested in [2024-03-01, 2024-03-02); feeds without rows are absent.
SELECT feed, count(*) AS rows FROM (
  SELECT 'bookings' AS feed, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t FROM bookings
  UNION ALL SELECT 'checkins', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM checkins
  UNION ALL SELECT 'screenings', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM screenings
  UNION ALL SELECT 'boardings', CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END FROM boardings)
WHERE t >= TIMESTAMP '2024-03-01 00:00:00' AND t < TIMESTAMP '2024-03-02 00:00:00'
GROUP BY feed
