WITH buys AS (
    SELECT trade_reference, security_id, day,
           trade_price - lag(trade_price) OVER (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference) AS delta,
           day IS NULL AS nd
    FROM latest_trades WHERE settlement_type = 'XRVP'
),
gl AS (
    SELECT *, CASE WHEN delta > 0 THEN delta WHEN delta IS NULL THEN NULL ELSE 0 END AS gain,
              CASE WHEN delta < 0 THEN -delta WHEN delta IS NULL THEN NULL ELSE 0 END AS loss
    FROM buys
),
av AS (
    SELECT trade_reference,
           avg(gain) OVER w AS ag, avg(loss) OVER w AS al
    FROM gl
    WINDOW w AS (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT t.trade_reference, 100 - 100 / (1 + av.ag / (av.al + 1e-10)) AS rsi_5
FROM latest_trades t LEFT JOIN av USING (trade_reference)
