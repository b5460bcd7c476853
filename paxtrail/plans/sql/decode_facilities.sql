-- Counter names of check-ins and lane names of screenings.
SELECT 'checkins' AS feed, c.id, c.code, (SELECT min(zjgt) FROM facilities f WHERE f.zjgt_pid = c.code) AS name
FROM (SELECT DISTINCT rowkey AS id, loc AS code FROM checkins) c
UNION ALL
SELECT 'screenings', s.id, s.code, (SELECT min(ajtdmc) FROM facilities f WHERE f.ajtdh = s.code)
FROM (SELECT DISTINCT rowkey AS id, channelNo AS code FROM screenings) s
