WITH t AS (
    SELECT upper(trim(trader_id)) AS trader_id, upper(trim(counterparty_id)) AS counterparty_id, day >= DATE '2025-12-01' AS recent,
           trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') AS failed, trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK') AS done
    FROM latest_trades WHERE trader_id IS NOT NULL AND counterparty_id IS NOT NULL AND day <= DATE '2025-12-31'
)
SELECT trader_id, counterparty_id, count(*) AS trades, count(*) FILTER (WHERE done) AS settled, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) / nullif(count(*) FILTER (WHERE done), 0)::DOUBLE AS failure_rate,
       count(*) FILTER (WHERE recent) AS recent_trades, count(*) FILTER (WHERE recent AND done) AS recent_settled,
       count(*) FILTER (WHERE recent AND failed) AS recent_failures,
       count(*) FILTER (WHERE recent AND failed) / nullif(count(*) FILTER (WHERE recent AND done), 0)::DOUBLE AS recent_failure_rate
FROM t GROUP BY 1, 2
