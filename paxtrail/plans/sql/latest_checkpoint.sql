-- Greatest end time per pipeline.
SELECT id, max(try_strptime(endtime, '%Y-%m-%d %H:%M:%S')) AS endtime FROM run_log GROUP BY id
