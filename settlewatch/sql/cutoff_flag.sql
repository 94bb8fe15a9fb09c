SELECT trade_reference,
       CASE WHEN trade_time IS NULL THEN NULL
            WHEN try_cast(split_part(trade_time, ':', 1) AS INT) > 15
              OR (try_cast(split_part(trade_time, ':', 1) AS INT) = 15
                  AND try_cast(split_part(trade_time, ':', 2) AS INT) > 0) THEN 1
            ELSE 0 END AS cutoff_depasse
FROM latest_trades
