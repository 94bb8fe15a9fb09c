WITH RECURSIVE seq AS (
    SELECT trade_reference, security_id, trade_price,
           row_number() OVER (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference) AS pos
    FROM latest_trades
),
ema(security_id, pos, trade_reference, fast, slow, macd, sig) AS (
    SELECT security_id, pos, trade_reference, trade_price, trade_price, NULL::DOUBLE, NULL::DOUBLE
    FROM seq WHERE pos = 1
    UNION ALL
    SELECT s.security_id, s.pos, s.trade_reference,
           0.5 * s.trade_price + 0.5 * e.fast,
           (1.0 / 3) * s.trade_price + (2.0 / 3) * e.slow,
           CASE WHEN s.pos >= 5 THEN (0.5 * s.trade_price + 0.5 * e.fast) - ((1.0 / 3) * s.trade_price + (2.0 / 3) * e.slow) END,
           CASE WHEN s.pos = 5 THEN (0.5 * s.trade_price + 0.5 * e.fast) - ((1.0 / 3) * s.trade_price + (2.0 / 3) * e.slow)
                WHEN s.pos > 5 THEN (2.0 / 3) * ((0.5 * s.trade_price + 0.5 * e.fast) - ((1.0 / 3) * s.trade_price + (2.0 / 3) * e.slow))
                                    + (1.0 / 3) * e.sig END
    FROM ema e JOIN seq s ON s.security_id = e.security_id AND s.pos = e.pos + 1
)
SELECT trade_reference, CASE WHEN pos <= 5 THEN 0.0 ELSE coalesce(macd - sig, 0.0) END AS macd_diff
FROM ema
