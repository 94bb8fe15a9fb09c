WITH v AS (
    SELECT DISTINCT trade_reference, received_at, trader_id, settlement_type, trade_status, try_strptime(trade_date, '%Y-%m-%d')::DATE AS day FROM trades
),
ends AS (
    SELECT *, lead(received_at) OVER (PARTITION BY trade_reference ORDER BY received_at) AS replaced_at,
           min(received_at) OVER (PARTITION BY trade_reference) AS first_at
    FROM v
),
t AS (SELECT * FROM ends WHERE replaced_at IS NULL AND settlement_type IN ('XRVP', 'XDVP') AND trader_id IS NOT NULL AND day IS NOT NULL),
near AS (
    SELECT t.trade_reference, t.first_at, o.replaced_at IS NULL AS last, o.received_at < t.first_at AND coalesce(o.replaced_at >= t.first_at, true) AS known,
           coalesce(o.trade_status IN ('RFSL', 'SFSL'), false) AS failed
    FROM t JOIN ends o ON o.trader_id = t.trader_id AND o.settlement_type = t.settlement_type AND o.day BETWEEN t.day - 5 AND t.day - 1
        AND o.trade_reference <> t.trade_reference
),
counts AS (
    SELECT trade_reference, count(*) FILTER (last) AS n, count(*) FILTER (last AND failed) AS f, count(*) FILTER (known) AS kn, count(*) FILTER (known AND failed) AS kf
    FROM near GROUP BY 1
)
SELECT t.trade_reference, t.first_at AS first_received_at, coalesce(n, 0) AS trained_trades, coalesce(f / nullif(n, 0), 0) AS trained_rate,
       coalesce(kn, 0) AS known_trades, coalesce(kf / nullif(kn, 0), 0) AS known_rate
FROM t LEFT JOIN counts c ON c.trade_reference = t.trade_reference
