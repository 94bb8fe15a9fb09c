WITH d AS (
    SELECT security_id, day, max(instrument_type) AS instrument_type, max(market_segment) AS market_segment
    FROM latest_trades WHERE day IS NOT NULL GROUP BY security_id, day
),
sec AS (
    SELECT security_id,
           arg_max(instrument_type, day) FILTER (WHERE instrument_type IS NOT NULL) AS instrument_type,
           arg_max(market_segment, day) FILTER (WHERE market_segment IS NOT NULL) AS market_segment
    FROM d GROUP BY security_id
)
SELECT t.day AS trade_date, t.trade_reference, t.trader_id, t.counterparty_id, t.security_id, sec.instrument_type, sec.market_segment,
       t.settlement_type, t.trade_status, t.settlement_amount,
       CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS is_suspension,
       s.suspension_probability, s.risk_label, s.model_version
FROM latest_trades t JOIN score_view s USING (trade_reference) LEFT JOIN sec ON sec.security_id = t.security_id
WHERE t.day IS NOT NULL AND s.suspension_predicted = 1 AND t.day >= DATE '2025-12-31' - 30 AND t.trader_id IS NOT NULL
