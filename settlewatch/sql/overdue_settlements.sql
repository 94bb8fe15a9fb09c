WITH o AS (
    SELECT *, try_strptime(settlement_date, '%Y-%m-%d')::DATE AS due, try_strptime(settled_date, '%Y-%m-%d')::DATE AS done
    FROM latest_trades WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OPEN')
)
SELECT trader_id, trade_currency, count(*) AS overdue_trades, sum(settlement_amount) AS overdue_amount, min(due) AS oldest_due_date,
       avg(DATE '2025-12-31' - due) AS mean_days_overdue
FROM o WHERE due < DATE '2025-12-31' AND (done IS NULL OR done > DATE '2025-12-31') AND trader_id IS NOT NULL
GROUP BY 1, 2
