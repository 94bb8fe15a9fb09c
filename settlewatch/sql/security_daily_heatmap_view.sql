WITH ordered AS (
    SELECT trade_reference, security_id, day,
           avg(settlement_amount) OVER (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling
    FROM latest_trades
),
liq AS (
    SELECT trade_reference,
           coalesce(rolling,
                    last_value(rolling IGNORE NULLS) OVER (ORDER BY security_id, day NULLS LAST, trade_reference
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    (SELECT avg(rolling) FROM ordered)) AS liquidite_volume_5j
    FROM ordered
),
buys AS (
    SELECT trade_reference, security_id, day,
           trade_price - lag(trade_price) OVER (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference) AS delta
    FROM latest_trades WHERE settlement_type = 'XRVP'
),
av AS (
    SELECT trade_reference,
           avg(CASE WHEN delta > 0 THEN delta WHEN delta IS NULL THEN NULL ELSE 0 END) OVER w AS ag,
           avg(CASE WHEN delta < 0 THEN -delta WHEN delta IS NULL THEN NULL ELSE 0 END) OVER w AS al
    FROM buys
    WINDOW w AS (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
d AS (
    SELECT security_id, day, max(instrument_type) AS instrument_type, max(market_segment) AS market_segment
    FROM latest_trades WHERE day IS NOT NULL GROUP BY security_id, day
),
sec AS (
    SELECT security_id,
           arg_max(instrument_type, day) FILTER (WHERE instrument_type IS NOT NULL) AS instrument_type,
           arg_max(market_segment, day) FILTER (WHERE market_segment IS NOT NULL) AS market_segment
    FROM d GROUP BY security_id
),
f AS (
    SELECT t.security_id, t.day, s.suspension_probability, s.suspension_predicted,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS is_suspension,
           100 - 100 / (1 + av.ag / (av.al + 1e-10)) AS rsi_5, liq.liquidite_volume_5j
    FROM latest_trades t LEFT JOIN score_view s USING (trade_reference)
    LEFT JOIN av USING (trade_reference) LEFT JOIN liq USING (trade_reference)
    WHERE t.day IS NOT NULL
)
SELECT f.security_id, sec.instrument_type, sec.market_segment, f.day AS trade_date, count(*) AS total_trades,
       count(*) FILTER (WHERE suspension_predicted = 1) AS flagged_trades,
       count(*) FILTER (WHERE is_suspension = 1) AS actual_suspensions,
       ((2 * sum(round(suspension_probability * 10000)::BIGINT) + count(suspension_probability)) // (2 * count(suspension_probability)))::DOUBLE / 10000 AS avg_risk_score,
       ((2 * (sum(rsi_5::DECIMAL(28,8)) * 100000000)::HUGEINT + count(rsi_5) * 1000000) // (2 * count(rsi_5) * 1000000))::DOUBLE / 100 AS avg_rsi_5,
       ((2 * (sum(liquidite_volume_5j::DECIMAL(28,8)) * 100000000)::HUGEINT + count(liquidite_volume_5j) * 1000000) // (2 * count(liquidite_volume_5j) * 1000000))::DOUBLE / 100 AS avg_liquidity_5d
FROM f LEFT JOIN sec ON sec.security_id = f.security_id
GROUP BY f.security_id, sec.instrument_type, sec.market_segment, f.day
