SELECT t.trade_reference, t.day AS trade_date,
       ('0x' || substr(md5(t.trader_id), 1, 15))::BIGINT AS trader_key,
       ('0x' || substr(md5(t.counterparty_id), 1, 15))::BIGINT AS counterparty_key,
       ('0x' || substr(md5(t.security_id), 1, 15))::BIGINT AS security_key,
       t.trade_status, try_strptime(t.settlement_date, '%Y-%m-%d')::DATE AS settlement_date,
       try_strptime(t.settled_date, '%Y-%m-%d')::DATE AS settled_date, t.settlement_amount,
       CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS is_suspension,
       s.suspension_probability, s.suspension_predicted, s.model_version
FROM latest_trades t LEFT JOIN score_view s USING (trade_reference)
WHERE t.day = DATE '2025-06-16'
