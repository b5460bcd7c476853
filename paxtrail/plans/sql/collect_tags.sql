-- Distinct alert categories per alert key, sorted by code point and comma-joined.
SELECT alert_key, coalesce(string_agg(DISTINCT sjly, ',' ORDER BY sjly COLLATE "C"), '') AS tags
FROM (SELECT upper(zjhm || replace(flate, '-', '')) AS alert_key, sjly FROM alerts)
GROUP BY alert_key
