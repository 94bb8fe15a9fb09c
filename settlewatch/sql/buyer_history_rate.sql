SELECT t.trade_reference,
       CASE WHEN t.settlement_type = 'XRVP' AND t.trader_id IS NOT NULL AND t.day IS NOT NULL THEN
            coalesce((SELECT count(*) FILTER (WHERE h.trade_status IN ('RFSL', 'SFSL'))::DOUBLE / nullif(count(*), 0)
                      FROM latest_trades h
                      WHERE h.settlement_type = 'XRVP' AND h.trader_id = t.trader_id
                        AND h.day BETWEEN t.day - 5 AND t.day - 1), 0.0)
            ELSE 0.0 END AS buyer_historical_suspens
FROM latest_trades t
