-- Bookings with a well-formed document number, identical rows once.
SELECT DISTINCT rowkey AS id, zjhm AS doc_no FROM bookings WHERE coalesce(starts_with(zjhm, 'N') OR length(zjhm) = 18, false)
