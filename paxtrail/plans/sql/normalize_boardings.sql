-- Normalized gate scans: one row per raw row.
SELECT rowkey AS id, upper(cNumber || flightNo || flightDate) AS journey_key, cNumber AS doc_no,
       cType AS doc_type, cnName AS passenger_name, flightNo AS flight_no,
       CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS flight_date,
       gate, brdno AS boarding_no, brdst AS boarding_status, seat,
       CASE WHEN regexp_full_match(optm, '[0-9]{14}') THEN try_strptime(optm, '%Y%m%d%H%M%S') END AS boarded_at,
       substr(cNumber, 1, 6) AS division_code,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at,
       xtZxbz AS deleted
FROM boardings
