SELECT count(*) AS trades, count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS suspended,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR'))::DOUBLE / nullif(count(*), 0) AS suspension_rate
FROM latest_trades
