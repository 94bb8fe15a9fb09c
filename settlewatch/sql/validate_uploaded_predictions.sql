SELECT trade_reference, trade_date, trader_id, counterparty_id, security_id, trade_status, suspension_probability,
       suspension_predicted, risk_label, model_version, predicted_at, source_file
FROM predictions
