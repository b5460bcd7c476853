-- Each screening's age on 2024-03-16 and its time shifted by 90 s, -5 h, 10 days and 1 month.
SELECT id, ts AS screened_at, CAST(DATE '2024-03-16' - CAST(ts AS DATE) AS INTEGER) AS age_days,
       ts + INTERVAL 90 SECOND AS plus_seconds, ts - INTERVAL 5 HOUR AS plus_hours,
       ts + INTERVAL 10 DAY AS plus_days, ts + INTERVAL 1 MONTH AS plus_months
FROM (SELECT rowkey AS id, CASE WHEN regexp_full_match(sctm, '[0-9]{14}') THEN try_strptime(sctm, '%Y%m%d%H%M%S') END AS ts FROM screenings)
