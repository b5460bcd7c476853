-- Row count of every table.
SELECT 'bookings' AS table_name, count(*) AS rows FROM bookings
UNION ALL SELECT 'checkins', count(*) FROM checkins
UNION ALL SELECT 'screenings', count(*) FROM screenings
UNION ALL SELECT 'boardings', count(*) FROM boardings
UNION ALL SELECT 'arrivals', count(*) FROM arrivals
UNION ALL SELECT 'alerts', count(*) FROM alerts
UNION ALL SELECT 'alert_sources', count(*) FROM alert_sources
UNION ALL SELECT 'notices', count(*) FROM notices
UNION ALL SELECT 'notice_logs', count(*) FROM notice_logs
UNION ALL SELECT 'dict_items', count(*) FROM dict_items
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'run_log', count(*) FROM run_log
