-- Normalized alert source pointers.
SELECT rowkey AS id, source, sourceid AS source_id, cnName AS passenger_name, zjhm AS doc_no,
       fssj AS occurred,
       CASE WHEN regexp_full_match(substr(xtLrsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtLrsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ingested_at,
       CASE WHEN regexp_full_match(substr(xtZhxgsj, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(xtZhxgsj, 1, 19), '%Y-%m-%d %H:%M:%S') END AS modified_at,
       xtZxbz AS deleted
FROM alert_sources
