-- Mirrored keys and derived columns of the seven feeds, one row per record id.
SELECT DISTINCT 'bookings' AS feed, rowkey AS id, upper(zjhm || flightNo || flightDate) AS journey_key,
       CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS flight_date, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at, substr(zjhm, 1, 6) AS division_code,
       xtZxbz AS deleted FROM bookings
UNION ALL SELECT DISTINCT 'checkins', rowkey, upper(cNumber || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END, substr(cNumber, 1, 6), xtZxbz FROM checkins
UNION ALL SELECT DISTINCT 'screenings', rowkey, upper(idcard || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END, substr(idcard, 1, 6), xtZxbz FROM screenings
UNION ALL SELECT DISTINCT 'boardings', rowkey, upper(cNumber || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END, substr(cNumber, 1, 6), xtZxbz FROM boardings
UNION ALL SELECT DISTINCT 'arrivals', rowkey, upper(zjhm || flightNo || flightDate), CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END, substr(zjhm, 1, 6), xtZxbz FROM arrivals
UNION ALL SELECT DISTINCT 'alerts', rowkey, upper(zjhm || replace(flate, '-', '')), CAST(NULL AS DATE),
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END, substr(zjhm, 1, 6), xtZxbz FROM alerts
UNION ALL SELECT DISTINCT 'alert_sources', rowkey, CAST(NULL AS VARCHAR), CAST(NULL AS DATE),
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END, substr(zjhm, 1, 6), xtZxbz FROM alert_sources
