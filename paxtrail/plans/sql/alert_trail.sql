-- Alerts flattened with their notices and log entries.
SELECT coalesce(l.rowkey, m.rowkey, a.id) AS id, a.id AS alert_id, m.rowkey AS message_id, l.rowkey AS log_id
FROM (SELECT DISTINCT rowkey AS id FROM alerts) a
LEFT JOIN notices m ON m.bussId = a.id
LEFT JOIN notice_logs l ON l.msgId = m.rowkey
