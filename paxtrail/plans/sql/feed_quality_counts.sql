-- Rows failing each journey-build check, per stage feed.
SELECT 'bookings' AS feed, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)) AS repeated,
       count(*) FILTER (WHERE NOT coalesce(starts_with(zjhm, 'N') OR length(zjhm) = 18, false)) AS invalid_document,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END IS NULL) AS bad_flight_date,
       count(*) FILTER (WHERE upper(zjhm || flightNo || flightDate) IS NULL) AS null_key,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_ingest_time,
       count(*) FILTER (WHERE xtZxbz = '1') AS deleted FROM bookings
UNION ALL
SELECT 'checkins', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkins)),
       count(*) FILTER (WHERE NOT coalesce(starts_with(cNumber, 'N') OR length(cNumber) = 18, false)), count(*) FILTER (WHERE CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END IS NULL),
       count(*) FILTER (WHERE upper(cNumber || flightNo || flightDate) IS NULL),
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END IS NULL), count(*) FILTER (WHERE xtZxbz = '1') FROM checkins
UNION ALL
SELECT 'screenings', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM screenings)),
       count(*) FILTER (WHERE NOT coalesce(starts_with(idcard, 'N') OR length(idcard) = 18, false)), count(*) FILTER (WHERE CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END IS NULL),
       count(*) FILTER (WHERE upper(idcard || flightNo || flightDate) IS NULL),
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END IS NULL), count(*) FILTER (WHERE xtZxbz = '1') FROM screenings
UNION ALL
SELECT 'boardings', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boardings)),
       count(*) FILTER (WHERE NOT coalesce(starts_with(cNumber, 'N') OR length(cNumber) = 18, false)), count(*) FILTER (WHERE CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END IS NULL),
       count(*) FILTER (WHERE upper(cNumber || flightNo || flightDate) IS NULL),
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END IS NULL), count(*) FILTER (WHERE xtZxbz = '1') FROM boardings
