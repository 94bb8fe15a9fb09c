SELECT trade_reference, CASE WHEN trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 ELSE 0 END AS fail_status
FROM latest_trades
