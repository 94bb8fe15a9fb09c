WITH h AS (
    SELECT t.trade_reference,
           CASE WHEN t.settlement_type = 'XRVP' AND t.trader_id IS NOT NULL AND t.day IS NOT NULL THEN
                coalesce((SELECT count(*) FILTER (WHERE x.trade_status IN ('RFSL', 'SFSL'))::DOUBLE / nullif(count(*), 0)
                          FROM latest_trades x WHERE x.settlement_type = 'XRVP' AND x.trader_id = t.trader_id
                            AND x.day BETWEEN t.day - 5 AND t.day - 1), 0.0) ELSE 0.0 END AS b,
           CASE WHEN t.settlement_type = 'XDVP' AND t.trader_id IS NOT NULL AND t.day IS NOT NULL THEN
                coalesce((SELECT count(*) FILTER (WHERE x.trade_status IN ('RFSL', 'SFSL'))::DOUBLE / nullif(count(*), 0)
                          FROM latest_trades x WHERE x.settlement_type = 'XDVP' AND x.trader_id = t.trader_id
                            AND x.day BETWEEN t.day - 5 AND t.day - 1), 0.0) ELSE 0.0 END AS s
    FROM latest_trades t
)
SELECT sv.trader_id, avg(h.b) AS avg_buyer_history, avg(h.s) AS avg_seller_history,
       count(*) FILTER (WHERE sv.suspension_predicted = 1) AS flagged
FROM score_view sv JOIN h USING (trade_reference)
WHERE sv.trader_id IS NOT NULL
GROUP BY sv.trader_id
ORDER BY flagged DESC, sv.trader_id LIMIT 15
