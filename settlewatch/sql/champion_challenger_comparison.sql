WITH s AS (
    SELECT trade_reference, model_version, arg_max(suspension_probability, predicted_at) AS p
    FROM predictions WHERE model_version IS NOT NULL AND suspension_probability IS NOT NULL GROUP BY 1, 2
),
j AS (
    SELECT s.*, CASE WHEN trade_status = 'OK' THEN 0 ELSE 1 END AS y
    FROM s JOIN latest_trades USING (trade_reference) WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')
),
r AS (SELECT *, (p >= 0.5) = (y = 1) AS hit FROM j)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS trades, sum(a.y) AS failures,
       count(*) FILTER (WHERE a.hit AND b.hit) AS both_right, count(*) FILTER (WHERE a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (WHERE NOT a.hit AND b.hit) AS only_b_right, count(*) FILTER (WHERE NOT a.hit AND NOT b.hit) AS both_wrong,
       avg((a.p - a.y) ** 2) AS squared_error_a, avg((b.p - b.y) ** 2) AS squared_error_b
FROM r a JOIN r b ON a.trade_reference = b.trade_reference AND a.model_version < b.model_version
GROUP BY 1, 2
