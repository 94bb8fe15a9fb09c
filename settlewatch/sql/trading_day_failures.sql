WITH t AS (SELECT day, trade_status FROM latest_trades WHERE day BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'),
c AS (
    SELECT d::DATE AS d, isodow(d) < 6 AND d::DATE NOT IN (SELECT holiday_date FROM market_holidays WHERE NOT partial_day AND holiday_date IS NOT NULL) AS is_trading_day
    FROM (SELECT unnest(generate_series((SELECT min(day) FROM t), (SELECT max(day) FROM t), INTERVAL 1 DAY)) AS d)
),
g AS (
    SELECT strftime(d, '%Y-%m') AS month, is_trading_day, count(DISTINCT d) AS calendar_days,
           count(DISTINCT d) - count(DISTINCT day) AS days_without_trades, count(day) AS trades,
           count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')) AS settled,
           count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS failures
    FROM c LEFT JOIN t ON day = d GROUP BY 1, 2
)
SELECT *, failures / nullif(settled, 0)::DOUBLE AS failure_rate,
       coalesce(printf('%.1f%%', 100 * failures / nullif(settled, 0)::DOUBLE), '—') AS failure_rate_text
FROM g
