WITH versions AS (SELECT DISTINCT security_id, updated_at, sector, market_cap_tier FROM security_master),
t AS (
    SELECT trade_reference, trade_status,
           (SELECT max(updated_at) FROM versions v WHERE v.security_id = l.security_id AND v.updated_at::DATE <= l.day) AS version, security_id
    FROM latest_trades l WHERE day IS NOT NULL
)
SELECT sector, market_cap_tier, count(*) AS trades, count(*) FILTER (trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')) AS settled,
       count(*) FILTER (trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS failures, failures / nullif(settled, 0) AS failure_rate
FROM t LEFT JOIN versions v ON v.security_id = t.security_id AND v.updated_at = t.version
GROUP BY 1, 2
