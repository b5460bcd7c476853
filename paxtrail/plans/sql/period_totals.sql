-- Bookings ingested in each named calendar period around 2024-05-15 10:30:00.
WITH p(period, "start", "end") AS (VALUES
  ('today', TIMESTAMP '2024-05-15 00:00:00', TIMESTAMP '2024-05-16 00:00:00'),
  ('last_3_days', TIMESTAMP '2024-05-12 00:00:00', TIMESTAMP '2024-05-16 00:00:00'),
  ('this_week', TIMESTAMP '2024-05-13 00:00:00', TIMESTAMP '2024-05-20 00:00:00'),
  ('this_month', TIMESTAMP '2024-05-01 00:00:00', TIMESTAMP '2024-06-01 00:00:00'),
  ('previous_month', TIMESTAMP '2024-04-01 00:00:00', TIMESTAMP '2024-05-01 00:00:00'),
  ('same_month_last_year', TIMESTAMP '2023-05-01 00:00:00', TIMESTAMP '2023-06-01 00:00:00'),
  ('this_quarter', TIMESTAMP '2024-04-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'),
  ('previous_quarter', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00'),
  ('same_quarter_last_year', TIMESTAMP '2023-04-01 00:00:00', TIMESTAMP '2023-07-01 00:00:00'),
  ('this_year', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00'),
  ('last_year', TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00')),
 t AS (SELECT CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts FROM bookings)
SELECT p.period, p."start", p."end", (SELECT count(*) FROM t WHERE ts >= p."start" AND ts < p."end") AS rows FROM p
