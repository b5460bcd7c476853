-- Journeys anchored at the boarding stage.
WITH b AS (SELECT DISTINCT upper(zjhm || flightNo || flightDate) AS k, rowkey AS id FROM bookings),
     c AS (SELECT DISTINCT upper(cNumber || flightNo || flightDate) AS k, rowkey AS id FROM checkins),
     s AS (SELECT DISTINCT upper(idcard || flightNo || flightDate) AS k, rowkey AS id FROM screenings),
     d AS (SELECT DISTINCT upper(cNumber || flightNo || flightDate) AS k, rowkey AS id FROM boardings),
     keyed AS (
       SELECT coalesce(b.k, c.k, s.k, d.k) AS journey_key, b.id AS booking_id, c.id AS checkin_id,
              s.id AS screening_id, d.id AS boarding_id
       FROM (SELECT * FROM b WHERE k IS NOT NULL) b
       FULL JOIN (SELECT * FROM c WHERE k IS NOT NULL) c ON b.k = c.k
       FULL JOIN (SELECT * FROM s WHERE k IS NOT NULL) s ON coalesce(b.k, c.k) = s.k
       FULL JOIN (SELECT * FROM d WHERE k IS NOT NULL) d ON coalesce(b.k, c.k, s.k) = d.k),
     allj AS (
       SELECT journey_key,
              CASE WHEN booking_id IS NOT NULL THEN 'booking' WHEN checkin_id IS NOT NULL THEN 'checkin'
                   WHEN screening_id IS NOT NULL THEN 'screening' ELSE 'boarding' END AS anchor,
              booking_id, checkin_id, screening_id, boarding_id FROM keyed
       UNION ALL SELECT NULL, 'booking', id, NULL, NULL, NULL FROM b WHERE k IS NULL
       UNION ALL SELECT NULL, 'checkin', NULL, id, NULL, NULL FROM c WHERE k IS NULL
       UNION ALL SELECT NULL, 'screening', NULL, NULL, id, NULL FROM s WHERE k IS NULL
       UNION ALL SELECT NULL, 'boarding', NULL, NULL, NULL, id FROM d WHERE k IS NULL)
SELECT booking_id, checkin_id, screening_id, boarding_id FROM allj WHERE anchor = 'boarding'
