SELECT day, count(*) AS total,
       count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS actual,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')) AS settled,
       count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*) AS predicted_rate,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR'))::DOUBLE
         / nullif(count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')), 0) AS actual_rate
FROM score_view WHERE day IS NOT NULL GROUP BY day
