WITH f AS (
    SELECT t.day, t.trader_id, s.suspension_probability, s.suspension_predicted,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS is_suspension
    FROM latest_trades t LEFT JOIN score_view s USING (trade_reference) WHERE t.day IS NOT NULL
)
SELECT day AS agg_date, count(*) AS total_trades, count(*) FILTER (WHERE suspension_predicted = 1) AS flagged_trades,
       round(count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*), 4) AS predicted_suspension_rate,
       count(*) FILTER (WHERE is_suspension = 1) AS actual_suspensions,
       round(count(*) FILTER (WHERE is_suspension = 1)::DOUBLE / nullif(count(is_suspension), 0), 4) AS actual_suspension_rate,
       count(DISTINCT trader_id) FILTER (WHERE suspension_predicted = 1) AS high_risk_participants,
       ((2 * sum(round(suspension_probability * 10000)::BIGINT) + count(suspension_probability)) // (2 * count(suspension_probability)))::DOUBLE / 10000 AS avg_suspension_probability
FROM f GROUP BY day
