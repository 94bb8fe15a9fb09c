SELECT trade_reference, day AS trade_day, trade_time, trade_status, trader_id, counterparty_id, security_id, settlement_type,
       try_strptime(settlement_date, '%Y-%m-%d')::DATE AS settlement_day, try_strptime(settled_date, '%Y-%m-%d')::DATE AS settled_day,
       settlement_amount, trade_price, trade_quantity, market_volume, received_at, trade_time IS NULL AS cutoff_time_missing
FROM latest_trades WHERE day IS NOT NULL
