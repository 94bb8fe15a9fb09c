WITH s AS (
    SELECT trader_id AS participant_id, day FROM latest_trades WHERE day IS NOT NULL AND trader_id IS NOT NULL
    UNION ALL
    SELECT counterparty_id, day FROM latest_trades WHERE day IS NOT NULL AND counterparty_id IS NOT NULL
)
SELECT ('0x' || substr(md5(participant_id), 1, 15))::BIGINT AS participant_key, participant_id,
       min(day) AS first_trade_date, max(day) AS last_trade_date
FROM s GROUP BY participant_id
