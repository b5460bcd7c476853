-- Alert sources with at least one alert and their sorted distinct categories.
SELECT s.rowkey AS id, s.source, s.sourceid,
       coalesce(string_agg(DISTINCT a.sjly, ',' ORDER BY a.sjly COLLATE "C"), '') AS tags,
       s.cnName, s.zjhm, s.fssj, CASE WHEN regexp_full_match(substr(s.xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(s.xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at, s.xtZxbz AS deleted
FROM alert_sources s JOIN alerts a ON a.sjlyid = s.rowkey
GROUP BY ALL
