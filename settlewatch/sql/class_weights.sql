WITH rows_ AS (SELECT *, CASE WHEN trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 ELSE 0 END AS fail_status
               FROM latest_trades WHERE trade_status IS DISTINCT FROM 'OPEN'),
days AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT day FROM rows_ WHERE day IS NOT NULL)),
cut AS (SELECT day AS cutoff_day FROM days WHERE i = floor(n * (1 - 0.2))),
tr AS (SELECT fail_status FROM rows_, cut WHERE day IS NOT NULL AND day <= cutoff_day),
c AS (SELECT count(*) FILTER (WHERE fail_status = 0) AS neg, count(*) FILTER (WHERE fail_status = 1) AS pos FROM tr)
SELECT 0 AS class, neg AS rows, 1.0::DOUBLE AS weight FROM c
UNION ALL
SELECT 1, pos, neg::DOUBLE / nullif(pos, 0) FROM c
