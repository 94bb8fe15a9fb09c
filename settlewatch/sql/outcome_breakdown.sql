SELECT CASE WHEN trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 'Confirmed Suspension'
            WHEN trade_status = 'OK' THEN 'Settled OK' ELSE 'Pending / OPEN' END AS outcome,
       count(*) AS trades
FROM score_view WHERE day IS NOT NULL GROUP BY 1
