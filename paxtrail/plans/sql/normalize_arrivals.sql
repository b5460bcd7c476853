-- Normalized inbound passengers: one row per raw row.
SELECT rowkey AS id, upper(zjhm || flightNo || flightDate) AS journey_key, zjhm AS doc_no,
       cnName AS passenger_name, flightNo AS flight_no,
       CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS flight_date,
       qfjcdm AS origin, ddjcdm AS dest, substr(zjhm, 1, 6) AS division_code,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at,
       xtZxbz AS deleted
FROM arrivals
