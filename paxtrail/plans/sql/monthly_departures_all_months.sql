-- Raw boarding rows per flight month from 2024-01 to 2024-06, zero for empty months.
WITH months AS (SELECT strftime(CAST(m AS DATE), '%Y%m') AS id
                FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)),
     c AS (SELECT strftime(d, '%Y%m') AS id, count(*) AS n
           FROM (SELECT CASE WHEN regexp_full_match(flightDate, '[0-9]{1,2}[A-Za-z]{3}[0-9]{2}') THEN CAST(try_strptime(flightDate, '%d%b%y') AS DATE) END AS d FROM boardings) WHERE d IS NOT NULL GROUP BY 1)
SELECT months.id, coalesce(c.n, 0) AS departures FROM months LEFT JOIN c USING (id)
