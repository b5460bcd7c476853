-- Check-ins ingested at or after the journeys checkpoint minus one hour.
WITH pos AS (SELECT max(try_strptime(endtime, '%Y-%m-%d %H:%M:%S')) AS p FROM run_log
             WHERE id = 'endtimestamp'),
     c AS (SELECT rowkey AS id, CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at FROM checkins)
SELECT c.id, c.ingested_at FROM c, pos
WHERE c.ingested_at IS NOT NULL AND (pos.p IS NULL OR c.ingested_at >= pos.p - INTERVAL 1 HOUR)
