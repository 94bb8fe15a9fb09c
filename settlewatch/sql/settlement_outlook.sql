SELECT try_strptime(settlement_date, '%Y-%m-%d')::DATE AS due_date, t.trader_id, trade_currency, count(*) AS pending_trades,
       sum(settlement_amount) AS pending_amount, count(*) FILTER (suspension_probability IS NULL) AS unscored_trades,
       count(*) FILTER (suspension_probability >= 0.5) AS flagged_trades, coalesce(sum(suspension_probability), 0) AS expected_failures,
       coalesce(sum(suspension_probability * settlement_amount), 0) AS expected_failed_amount
FROM latest_trades t LEFT JOIN score_view s ON s.trade_reference = t.trade_reference
WHERE t.trade_status = 'OPEN' AND due_date >= DATE '2025-12-31'
GROUP BY 1, 2, 3
