WITH f AS (
    SELECT t.day, t.trader_id, s.suspension_probability, s.suspension_predicted,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS is_suspension
    FROM latest_trades t LEFT JOIN score_view s USING (trade_reference) WHERE t.day IS NOT NULL AND t.trader_id IS NOT NULL
)
SELECT trader_id, day AS trade_date, count(*) AS total_trades, count(*) FILTER (WHERE suspension_predicted = 1) AS flagged_trades,
       count(*) FILTER (WHERE is_suspension = 1) AS actual_suspensions, ((2 * sum(round(suspension_probability * 10000)::BIGINT) + count(suspension_probability)) // (2 * count(suspension_probability)))::DOUBLE / 10000 AS avg_risk_score,
       count(*) FILTER (WHERE is_suspension = 1)::DOUBLE / nullif(count(is_suspension), 0) AS actual_suspension_rate
FROM f GROUP BY trader_id, day
