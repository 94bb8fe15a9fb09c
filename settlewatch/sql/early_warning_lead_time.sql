WITH f AS (SELECT trade_reference, min(predicted_at)::DATE AS flag_day FROM predictions WHERE suspension_predicted = 1 GROUP BY 1),
s AS (
    SELECT settlement_cycle, try_strptime(settlement_date, '%Y-%m-%d')::DATE AS due, flag_day
    FROM latest_trades LEFT JOIN f USING (trade_reference) WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')
)
SELECT strftime(due, '%Y-%m') AS due_month, settlement_cycle, count(*) AS suspensions,
       count(*) FILTER (WHERE flag_day < due) AS flagged_in_time, count(*) FILTER (WHERE flag_day >= due) AS flagged_late,
       count(*) FILTER (WHERE flag_day IS NULL) AS missed,
       count(*) FILTER (WHERE flag_day < due) / count(*)::DOUBLE AS in_time_share,
       avg(due - flag_day) FILTER (WHERE flag_day < due) AS mean_lead_days
FROM s WHERE due IS NOT NULL GROUP BY 1, 2
