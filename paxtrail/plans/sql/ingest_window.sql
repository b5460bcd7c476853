-- Bookings ingested from 2024-03-01 00:00:00 through 2024-03-31 23:59:59 inclusive.
SELECT id, ingested_at FROM (
  SELECT rowkey AS id, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at FROM bookings)
WHERE ingested_at >= TIMESTAMP '2024-03-01 00:00:00' AND ingested_at <= TIMESTAMP '2024-03-31 23:59:59'
