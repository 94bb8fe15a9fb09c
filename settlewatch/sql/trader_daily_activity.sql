SELECT trade_reference,
       CASE WHEN trader_id IS NULL OR day IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY trader_id, day) END::INT AS daily_activity
FROM latest_trades
