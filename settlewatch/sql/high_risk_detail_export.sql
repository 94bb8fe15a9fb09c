SELECT s.trade_reference, s.day, s.trader_id, s.counterparty_id, s.security_id, s.trade_status, s.suspension_probability,
       s.suspension_predicted,
       CASE WHEN s.suspension_predicted = 1 THEN 'HIGH RISK' WHEN s.suspension_predicted = 0 THEN 'LOW RISK' END AS risk_label,
       CASE WHEN s.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN s.trade_status = 'OK' THEN 0 END AS is_suspension,
       t.settlement_amount, t.trade_price, t.trade_quantity, t.settlement_type
FROM score_view s LEFT JOIN latest_trades t USING (trade_reference)
ORDER BY s.suspension_probability DESC NULLS LAST, s.trade_reference
