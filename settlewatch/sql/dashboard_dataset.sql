SELECT s.trade_reference, s.trade_date, s.day, strftime(s.day, '%Y-%m') AS month, dayname(s.day) AS day_name,
       s.trader_id, s.security_id, s.trade_status, t.instrument_type, t.market_segment, t.trade_time,
       s.suspension_probability, s.suspension_predicted,
       CASE WHEN s.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN s.trade_status = 'OK' THEN 0 END AS is_suspension,
       CASE WHEN s.suspension_predicted = 1 THEN 'HIGH RISK' WHEN s.suspension_predicted = 0 THEN 'LOW RISK' END AS risk_label
FROM score_view s LEFT JOIN latest_trades t USING (trade_reference)
