-- The ten newest distinct watch alerts with the total number of matches.
WITH m AS (SELECT DISTINCT rowkey, fshj FROM alerts WHERE sjly = '布控')
SELECT CAST(rank AS INTEGER) AS rank, id, fshj, total FROM (
  SELECT row_number() OVER (ORDER BY fshj DESC NULLS LAST, rowkey) AS rank, rowkey AS id, fshj,
         (SELECT count(*) FROM m) AS total FROM m)
WHERE rank <= 10
