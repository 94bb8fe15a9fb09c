WITH v AS (
    SELECT DISTINCT 'instrument_type' AS filter, instrument_type AS value FROM latest_trades WHERE instrument_type IS NOT NULL
    UNION SELECT DISTINCT 'market_segment', market_segment FROM latest_trades WHERE market_segment IS NOT NULL
    UNION SELECT DISTINCT 'trader_id', trader_id FROM latest_trades WHERE trader_id IS NOT NULL
    UNION SELECT DISTINCT 'security_id', security_id FROM latest_trades WHERE security_id IS NOT NULL
)
SELECT filter, value, row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "binary") AS position FROM v
