WITH rows_ AS (SELECT *, CASE WHEN trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 ELSE 0 END AS fail_status
               FROM latest_trades WHERE trade_status IS DISTINCT FROM 'OPEN'),
days AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT day FROM rows_ WHERE day IS NOT NULL)),
cut AS (SELECT day AS cutoff_day FROM days WHERE i = floor(n * (1 - 0.2))),
s AS (SELECT CASE WHEN day <= cutoff_day THEN 'train' ELSE 'test' END AS split, fail_status
      FROM rows_, cut WHERE day IS NOT NULL)
SELECT split, count(*) AS rows, sum(fail_status)::BIGINT AS positives, count(*) - sum(fail_status)::BIGINT AS negatives,
       sum(fail_status)::DOUBLE / count(*) AS positive_rate,
       (count(*) - sum(fail_status))::DOUBLE / nullif(sum(fail_status), 0) AS neg_pos_ratio
FROM s GROUP BY split
