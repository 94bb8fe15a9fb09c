SELECT trade_reference,
       CASE WHEN trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN trade_status = 'OK' THEN 0 END AS is_suspension,
       CASE WHEN trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 'Confirmed Suspension'
            WHEN trade_status = 'OK' THEN 'Settled OK' ELSE 'Pending / OPEN' END AS outcome
FROM latest_trades
