-- Live alerts per category, ten largest buckets first.
SELECT sjly AS value, count(*) AS count FROM (SELECT DISTINCT * FROM alerts WHERE xtZxbz = '0')
WHERE sjly IS NOT NULL GROUP BY sjly ORDER BY count DESC, value COLLATE "C" LIMIT 10
