SELECT security_id, count(DISTINCT day) AS active_days,
       count(DISTINCT day)::DOUBLE / (SELECT count(DISTINCT day) FROM latest_trades WHERE day IS NOT NULL)
           AS global_exchange_frequency
FROM latest_trades
WHERE day IS NOT NULL
GROUP BY security_id
