WITH rows_ AS (SELECT * FROM latest_trades WHERE trade_status IS DISTINCT FROM 'OPEN'),
days AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT day FROM rows_ WHERE day IS NOT NULL)),
cut AS (SELECT day AS cutoff_day FROM days WHERE i = floor(n * (1 - 0.2)))
SELECT trade_reference, CASE WHEN day <= cutoff_day THEN 'train' ELSE 'test' END AS split,
       CASE WHEN settlement_type = 'XRVP' THEN 1 ELSE 0 END AS settlement_type_XRVP
FROM rows_, cut WHERE day IS NOT NULL
