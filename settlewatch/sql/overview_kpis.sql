SELECT count(*) AS total_trades,
       count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
       count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / nullif(count(*), 0) AS predicted_rate,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS actual,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')) AS settled,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR'))::DOUBLE
         / nullif(count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')), 0) AS actual_rate,
       count(DISTINCT trader_id) FILTER (WHERE suspension_predicted = 1) AS high_risk_participants
FROM score_view WHERE day IS NOT NULL
