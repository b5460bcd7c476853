-- Alerts that are not soft-deleted.
SELECT rowkey AS id, sjly AS category FROM alerts WHERE xtZxbz = '0'
