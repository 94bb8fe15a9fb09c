SELECT trade_reference, min(received_at) AS first_received_at, max(received_at) AS resolved_at,
       arg_max_null(trade_status, received_at) AS final_status,
       CASE WHEN arg_max_null(trade_status, received_at) IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1
            WHEN arg_max_null(trade_status, received_at) = 'OK' THEN 0 END AS is_suspension
FROM trades
GROUP BY trade_reference
HAVING arg_min_null(trade_status, received_at) = 'OPEN' AND arg_max_null(trade_status, received_at) IS DISTINCT FROM 'OPEN'
