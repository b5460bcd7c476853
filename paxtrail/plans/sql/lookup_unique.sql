-- The booking of every alert source pointing at the bookings feed.
SELECT DISTINCT b.rowkey AS id, b.zjhm, b.flightNo, b.flightDate
FROM bookings b
WHERE b.rowkey IN (SELECT sourceid FROM alert_sources WHERE source = 'bookings' AND sourceid IS NOT NULL)
