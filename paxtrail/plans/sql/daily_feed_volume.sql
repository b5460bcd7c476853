-- Raw rows ingested on 2024-03-15 in each of the seven feeds.
SELECT feed, DATE '2024-03-15' AS period, rows, TIMESTAMP '2024-07-16 00:00:00' AS computed_at FROM (
  SELECT 'bookings' AS feed, count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) AS rows FROM bookings
  UNION ALL SELECT 'checkins', count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) FROM checkins
  UNION ALL SELECT 'screenings', count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) FROM screenings
  UNION ALL SELECT 'boardings', count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) FROM boardings
  UNION ALL SELECT 'arrivals', count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) FROM arrivals
  UNION ALL SELECT 'alerts', count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) FROM alerts
  UNION ALL SELECT 'alert_sources', count(*) FILTER (WHERE starts_with(xtLrsj, '2024-03-15')) FROM alert_sources)
