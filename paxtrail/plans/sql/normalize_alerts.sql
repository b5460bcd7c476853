-- Normalized alerts keyed by document plus hyphen-free flight reference.
SELECT rowkey AS id, upper(zjhm || replace(flate, '-', '')) AS alert_key, zjhm AS doc_no,
       sjly AS category, sjlyid AS source_id,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at,
       xtZxbz AS deleted
FROM alerts
