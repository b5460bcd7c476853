-- Newest check-in per journey key; NULL ingest times rank lowest, rowkey breaks ties.
SELECT journey_key, id, seat FROM (
  SELECT upper(cNumber || flightNo || flightDate) AS journey_key, rowkey AS id, seat,
         row_number() OVER (PARTITION BY upper(cNumber || flightNo || flightDate)
                            ORDER BY CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END DESC NULLS LAST, rowkey DESC) AS rn
  FROM checkins)
WHERE rn = 1
