-- Tag patches for stage records that alerts were matched on; stubs for unknown records.
WITH t AS (
  SELECT s.source AS feed, s.sourceid AS id,
         coalesce(string_agg(DISTINCT a.sjly, ',' ORDER BY a.sjly COLLATE "C"), '') AS tags
  FROM alert_sources s JOIN alerts a ON a.sjlyid = s.rowkey
  WHERE s.source IN ('bookings', 'checkins', 'screenings', 'boardings') AND s.sourceid IS NOT NULL
  GROUP BY 1, 2),
 known AS (SELECT 'bookings' AS feed, rowkey AS id FROM bookings
           UNION SELECT 'checkins', rowkey FROM checkins
           UNION SELECT 'screenings', rowkey FROM screenings
           UNION SELECT 'boardings', rowkey FROM boardings)
SELECT t.feed, t.id, t.tags, known.id IS NULL AS stub
FROM t LEFT JOIN known ON known.feed = t.feed AND known.id = t.id
