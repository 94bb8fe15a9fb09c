SELECT t.trade_reference, t.day AS trade_date, strftime(t.day, '%Y%m%d')::BIGINT AS date_key, t.trade_status,
       CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS is_suspension,
       s.suspension_probability, s.suspension_predicted, s.risk_label, s.model_version, s.predicted_at
FROM latest_trades t LEFT JOIN score_view s USING (trade_reference)
WHERE t.day = DATE '2025-06-16'
