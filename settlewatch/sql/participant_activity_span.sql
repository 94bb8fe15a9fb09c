WITH s AS (
    SELECT trader_id AS participant_id, day, 'trader' AS side FROM latest_trades WHERE day IS NOT NULL AND trader_id IS NOT NULL
    UNION ALL
    SELECT counterparty_id, day, 'counterparty' FROM latest_trades WHERE day IS NOT NULL AND counterparty_id IS NOT NULL
)
SELECT participant_id, min(day) AS first_trade_date, max(day) AS last_trade_date,
       count(*) FILTER (WHERE side = 'trader') AS as_trader, count(*) FILTER (WHERE side = 'counterparty') AS as_counterparty
FROM s GROUP BY participant_id
