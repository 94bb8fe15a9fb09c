SELECT s.trade_reference, s.trade_date, s.trader_id, s.counterparty_id, s.security_id, s.trade_status, s.suspension_probability,
       s.suspension_predicted, s.risk_label, s.model_version, s.predicted_at, s.source_file, r.scored_runs
FROM score_view s
JOIN (SELECT trade_reference, count(DISTINCT predicted_at) AS scored_runs FROM predictions GROUP BY trade_reference) r USING (trade_reference)
